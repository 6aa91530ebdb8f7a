"""Label encoding for categorical columns, with reusable codes to encode new rows consistently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_from_arrays, try_element_at
from pyspark.sql.types import ArrayType

from cohortlab.operators.joins import lookup_join
from cohortlab.operators.ordering import OrderedGroups, fits_one_task
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import typed_literal, create_small_df

MAX_INLINE_CODES = 256


def count_profiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the count ``n_rows`` per combination of ``columns``, dropping any with nulls."""
    non_null_df = df.dropna(subset=list(columns))
    return materialize(non_null_df.groupBy(*columns).agg(count("*").alias("n_rows")))


def build_label_codes(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's values in ascending order.

    Returns ``(column_name, category, code, n_rows)`` from the result of :func:`count_profiles`.
    All ``columns`` must have the same data type.
    """
    categories = (
        profiles.unpivot("n_rows", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    is_large = not fits_one_task(profiles.sparkSession, profiles.count())
    groups = OrderedGroups(
        materialize(categories) if is_large else categories,
        ["column_name"],
        ["category"],
        sliced=is_large,
    )
    code = (groups.row_number() - 1).cast("int")
    return groups.rows.select("column_name", "category", code.alias("code"), "n_rows")


class CodeBook:
    """Encodes categories using ``(column_name, category, code)`` entries.

    Up to ``MAX_INLINE_CODES`` entries are inlined as literals; more are applied with a lookup join.
    """

    def __init__(self, entries: DataFrame):
        first_entries = entries.take(MAX_INLINE_CODES + 1)
        if len(first_entries) <= MAX_INLINE_CODES:
            self._inline = first_entries
            self.entries = create_small_df(
                entries.sparkSession, first_entries, entries.schema
            )
        else:
            self._inline = None
            self.entries = materialize(entries)

    def encode(
        self,
        df: DataFrame,
        values: Mapping[str, Column] | Sequence[str],
        row_id: Sequence[str],
    ) -> DataFrame:
        """Add ``<name>_code`` per named expression or column; null or unseen values map to null."""
        if not isinstance(values, Mapping):
            values = {name: col(name) for name in values}
        if self._inline is not None:
            return df.withColumns(
                {
                    f"{name}_code": self._inline_code(name, value)
                    for name, value in values.items()
                }
            )
        for name, value in values.items():
            codes = self.entries.where(col("column_name") == name).select(
                col("category").alias("_category"), col("code").alias(f"{name}_code")
            )
            keyed_df = df.withColumn("_category", value)
            encoded_df = lookup_join(keyed_df, codes, ["_category"], "left", row_id)
            df = materialize(encoded_df.drop("_category"))
        return df

    def replace(
        self, df: DataFrame, columns: Sequence[str], row_id: Sequence[str]
    ) -> DataFrame:
        """Replace the categories in ``columns`` with their codes."""
        encoded_df = self.encode(df, columns, row_id).drop(*columns)
        return encoded_df.withColumnsRenamed({f"{name}_code": name for name in columns})

    def _inline_code(self, name: str, value: Column) -> Column:
        codes = {
            row.category: row.code for row in self._inline if row.column_name == name
        }
        categories = typed_literal(
            list(codes), ArrayType(self.entries.schema["category"].dataType)
        )
        mapping = map_from_arrays(
            categories, typed_literal(list(codes.values()), "array<int>")
        )
        return try_element_at(mapping, value)
