"""Incremental PCA over a stream of mark sheets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlab.functions.numbers import zero_if_negligible
from cohortlab.operators.moments import SUMMARY_SCHEMA, Moments
from cohortlab.operators.pca import MARK_SHEETS, PrincipalComponents
from cohortlab.sources.small import typed_literal
from cohortlab.sources.stored import KeyedTable
from cohortlab.streaming.job import StreamJob

_MODEL_SCHEMA = f"subjects int, {SUMMARY_SCHEMA}, covariance array<array<double>>, pc1 array<double>"


class MarksComponents(StreamJob):
    """Maintain the subject means, covariance and first principal component in ``model``.

    Each batch's moments are merged with the stored moments, so no sheet is read twice.
    """

    source_table = "exam_marks"

    def __init__(
        self, spark: SparkSession, output: str, subjects: int = MARK_SHEETS.width
    ):
        super().__init__(spark, output)
        self._vectors = replace(MARK_SHEETS, width=subjects)
        self.model = KeyedTable(spark, f"{output}/model", _MODEL_SCHEMA, ["subjects"])

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_moments = Moments.from_table(
            self.model.read(before=batch_id), self._vectors.width
        )
        moments = Moments.pooled([prior_moments, self._vectors.moments(batch_df)])
        pca = PrincipalComponents(self.spark, self._vectors, moments)
        pc1 = pca.loadings[0].tolist() if pca.loadings else []
        model_df = moments.to_table(self.spark).withColumns(
            {
                "subjects": lit(self._vectors.width),
                "covariance": typed_literal(
                    pca.covariance.tolist(), "array<array<double>>"
                ),
                "pc1": typed_literal(pc1, "array<double>"),
            }
        )
        self.model.replace(model_df, batch_id)

    def result(self) -> DataFrame:
        loadings_df = self.model.read().selectExpr(
            "*", "posexplode(pc1) as (pos, loading)"
        )
        return loadings_df.withColumn(
            "pc1_loading", zero_if_negligible(col("loading"))
        ).selectExpr(
            "pos + 1 as subject",
            "n as n_sheets",
            "mean[pos] as subject_mean",
            "covariance[pos][pos] as subject_variance",
            "pc1_loading",
        )
