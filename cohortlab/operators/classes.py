"""Class label indexing and per-class aggregation for fitted classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    map_entries,
    map_from_arrays,
    map_zip_with,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from cohortlab.sources.small import typed_literal

# A model's labels and per-class totals are embedded in its queries as literals.
MAX_CLASSES = 100_000
MAX_CLASS_COLUMNS = 8


@dataclass(frozen=True)
class ClassLabels:
    """Class labels in ascending order, with their Spark type. Classes are indexed from 0."""

    labels: Sequence[str | int | bool]
    label_type: str

    @classmethod
    def of(cls, df: DataFrame, column: str, labels: Iterable) -> ClassLabels:
        """Build from the distinct ``labels``, using the data type of ``column`` in ``df``."""
        return cls(sorted(set(labels)), df.schema[column].dataType.simpleString())

    def __len__(self) -> int:
        return len(self.labels)

    def number(self, label: Column | str) -> Column:
        """Return the class index of ``label``: -1 if it is unknown, null if it is null."""
        label_col = col(label) if isinstance(label, str) else label
        return (array_position(self._array(), label_col) - 1).cast("int")

    def label(self, class_index: Column | str) -> Column:
        """Return the label at ``class_index``, or null if the index is out of range."""
        return get(self._array(), class_index)

    def _array(self) -> Column:
        return typed_literal(list(self.labels), f"array<{self.label_type}>")


def to_dense_array(sparse_map: Column | str, n_classes: int) -> Column:
    """Convert a map keyed by class index to a dense array, filling missing classes with 0."""
    zeros = map_from_arrays(
        typed_literal(list(range(n_classes)), "array<int>"),
        typed_literal([0] * n_classes, "array<int>"),
    )
    dense_map = map_zip_with(
        zeros, sparse_map, lambda _, zero, value: coalesce(value, zero)
    )
    return sort_array(map_entries(dense_map))["value"]


def sum_per_class(
    df: DataFrame,
    keys: Sequence[str],
    n_classes: int,
    weight: str = "1",
    **templates: str,
) -> DataFrame:
    """Group by ``keys`` and sum each SQL template over ``cells`` into an array indexed by class.

    The ``cells`` column maps class indices to values. In a template, ``{c}`` and ``{v}`` are
    placeholders for a map entry's class and value. A row contributes nothing to classes missing
    from its map. The ``known`` output column is the total ``weight`` of rows with a non-null map.

    Up to ``MAX_CLASS_COLUMNS`` classes use one aggregate each, which needs a single shuffle. Beyond
    that the map is exploded, so the cost scales with the number of entries rather than classes.
    """
    known_weight_sql = f"if(cells is null, 0, {weight})"
    if n_classes <= MAX_CLASS_COLUMNS:

        def build_unrolled_agg(name: str) -> Column:
            class_exprs = (
                templates[name].format(c=c, v=f"cells[{c}]") for c in range(n_classes)
            )
            sums_sql = ", ".join(f"coalesce(sum({expr}), 0)" for expr in class_exprs)
            return F.expr(f"array({sums_sql}) as {name}")

        return df.groupBy(*keys).agg(
            F.expr(f"sum({known_weight_sql}) as known"),
            *map(build_unrolled_agg, templates),
        )

    sum_exprs = (
        f"sum({templates[name].format(c='_class', v='_value')}) as {name}"
        for name in templates
    )
    class_sums = collect_list(
        when(col("_class").isNotNull(), struct("_class", *templates))
    )
    class_maps = (
        map_from_arrays("found._class", f"found.{name}") for name in templates
    )
    return (
        df.select("*", posexplode_outer("cells").alias("_place", "_class", "_value"))
        .groupBy(*keys, "_class")
        .agg(
            F.expr(f"sum(if(_place > 0, 0, {known_weight_sql})) as known"),
            *map(F.expr, sum_exprs),
        )
        .groupBy(*keys)
        .agg(F.sum("known").alias("known"), class_sums.alias("found"))
        .withColumns(
            {
                name: to_dense_array(class_map, n_classes)
                for name, class_map in zip(templates, class_maps)
            }
        )
        .drop("found")
    )
