"""Decision trees over label-encoded categorical features, with the codes treated as ordinal.

The input is scanned once and aggregated into counts per profile (a distinct combination of values).
The tree is trained on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    get,
    isnull,
    lit,
    when,
)

from cohortlab.functions.numbers import zero_if_negligible
from cohortlab.operators.encoding import CodeBook, count_profiles, build_label_codes
from cohortlab.operators.trees import DecisionTree, SplitSearch
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.small import create_small_df

_SPLIT_GAINS_SCHEMA = (
    "feature string, left_code int, n_left bigint, n_right bigint, gain double"
)


def _encode_profiles(
    df: DataFrame, features: Sequence[str], label: str, *extra_columns: str
) -> tuple[CodeBook, DataFrame]:
    """Return the training data's codebook and its profile counts with the features encoded."""
    columns = [*features, label]
    profiles = count_profiles(df, [*columns, *extra_columns])
    codes = CodeBook(build_label_codes(profiles, columns))
    return codes, codes.replace(profiles, features, row_id=columns)


@dataclass(frozen=True)
class CategoricalTree:
    """A fitted decision tree and the codebook used to encode its training data."""

    codes: CodeBook
    tree: DecisionTree

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, max_depth: int = 3
    ) -> CategoricalTree:
        """Fit on the rows whose features and label are all non-null."""
        codes, encoded = _encode_profiles(df, features, label)
        return cls(codes, DecisionTree.fit(encoded, features, label, max_depth))

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the id, ``leaf_id`` and ``predicted`` label for each row.

        The prediction is null if a feature value is missing or unseen.
        """
        features = self.tree.features
        encoded = self.codes.replace(
            df.select(id_column, *features), features, [id_column]
        )
        return self.tree.predict(encoded).drop(*features)

    def unusable(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows with a missing or unseen feature value, each with a ``reason``."""
        features = self.tree.features
        reasons = (
            when(isnull(name), f"{name} is missing").when(
                isnull(f"{name}_code"), format_string(f"{name} '%s' is unseen", name)
            )
            for name in features
        )
        return (
            self.codes.encode(df, features, [id_column])
            .where(" or ".join(f"{name}_code is null" for name in features))
            .select(*df.columns, concat_ws("; ", *reasons).alias("reason"))
        )

    def save(self, path: str) -> None:
        """Write the ``codes`` and ``nodes`` tables under ``path``."""
        nodes = self.tree.nodes(self.codes.entries.sparkSession)
        OutputFolder(path).write_model({"codes": self.codes.entries}, {"nodes": nodes})

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> CategoricalTree:
        """Load a model that was fitted on ``features`` and written by :meth:`save`."""
        codes, nodes = OutputFolder(path).read_model(spark, "codes", "nodes")
        return cls(CodeBook(codes), DecisionTree.from_nodes(nodes, features))


def build_feature_table(
    df: DataFrame, id_column: str, features: Sequence[str], label: str
) -> DataFrame:
    """Return feature codes and ``target_code`` per row; ``is_training`` flags null-free rows."""
    columns = [*features, label]
    codes = CodeBook(build_label_codes(count_profiles(df, columns), columns))
    return codes.encode(df, columns, row_id=[id_column]).selectExpr(
        id_column,
        *(f"{name}_code" for name in features),
        f"{label}_code as target_code",
        f"{' and '.join(f'{name} is not null' for name in columns)} as is_training",
    )


def compute_root_split_gains(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the information gain, in bits, of each candidate root split ``code <= left_code``."""
    _, encoded = _encode_profiles(df, features, label)
    search = SplitSearch(encoded, features, label)
    if search.root is None:
        return create_small_df(df.sparkSession, [], _SPLIT_GAINS_SCHEMA)
    return search.candidates([search.root]).select(
        get(lit(list(features)), "feature").alias("feature"),
        col("value").cast("int").alias("left_code"),
        "n_left",
        "n_right",
        zero_if_negligible(col("gain")).alias("gain"),
    )


def evaluate_accuracy_by_depth(
    df: DataFrame, features: Sequence[str], label: str, max_depth: int
) -> DataFrame:
    """Compute train and test accuracy at each depth from 1 to ``max_depth`` using a single fit.

    Rows flagged ``is_test`` are held out from training but share the training rows' codebook.
    """
    _, encoded = _encode_profiles(df, features, label, "is_test")
    tree = DecisionTree.fit(encoded.where("not is_test"), features, label, max_depth)

    def count_sql(condition: str) -> str:
        return f"sum(if({condition}, n_rows, 0))"

    def accuracy_sql(condition: str) -> str:
        return f"try_divide({count_sql(f'{condition} and predicted = `{label}`')}, {count_sql(condition)})"

    return (
        tree.predict_by_depth(encoded, range(1, max_depth + 1))
        .groupBy("max_depth")
        .agg(
            expr(count_sql("not is_test")).alias("n_train"),
            expr(count_sql("is_test")).alias("n_test"),
            expr(accuracy_sql("not is_test")).alias("train_accuracy"),
            expr(accuracy_sql("is_test")).alias("test_accuracy"),
        )
    )
