"""Principal component analysis (PCA) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlab.jobs import components as jobs
from cohortlab.operators import pca
from cohortlab.operators.pca import MARK_SHEETS, PrincipalComponents
from cohortlab.sources.scratch import scratch_path
from cohortlab.sources.tables import load_table, table_path

EMBEDDINGS = pca.VectorColumn("embedding", 64)
VARIANCE_TO_KEEP = 0.9
N_OUTLIERS = 100


def _fit_marks_pca(
    spark: SparkSession, data_dir: str
) -> tuple[PrincipalComponents, DataFrame]:
    sheets = load_table(spark, data_dir, "exam_marks")
    return PrincipalComponents.fit(sheets, MARK_SHEETS), sheets


def marks_subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean mark per subject across valid mark sheets."""
    model, _ = _fit_marks_pca(spark, data_dir)
    return jobs.rename_feature_columns(model.means())


def marks_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center the marks by subject."""
    sheets = load_table(spark, data_dir, "exam_marks")
    return jobs.rename_feature_columns(pca.mean_center(sheets, MARK_SHEETS, "sheet_id"))


def marks_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance of every pair of subjects."""
    model, _ = _fit_marks_pca(spark, data_dir)
    return jobs.rename_feature_columns(model.covariances())


def marks_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of all components, which show which subjects are correlated."""
    model, _ = _fit_marks_pca(spark, data_dir)
    return jobs.rename_feature_columns(model.components())


def marks_first_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid mark sheet's score on the first principal component."""
    sheets_path = table_path(data_dir, "exam_marks")
    return jobs.analyse_marks(spark, sheets_path, scratch_path(spark, "marks"))


def marks_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA eigenvalues for the mark sheets in descending order."""
    sheets_path = table_path(data_dir, "exam_marks")
    return jobs.tabulate_scree(spark, sheets_path, scratch_path(spark, "scree")).drop(
        "cumulative_share"
    )


def marks_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each mark sheet onto the top components that explain 90% of the variance."""
    model, sheets = _fit_marks_pca(spark, data_dir)
    n_components = model.components_for(VARIANCE_TO_KEEP)
    stack_args = ", ".join(
        f"{component}, pc{component}" for component in range(1, n_components + 1)
    )
    unpivot_expr = expr(f"stack({n_components}, {stack_args}) as (component, score)")
    return model.scores(sheets, n_components).select("sheet_id", unpivot_expr)


def marks_outlier_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mark sheets with the largest residuals from the first component.

    These indicate uneven performance across subjects or data entry errors.
    """
    model, sheets = _fit_marks_pca(spark, data_dir)
    return pca.find_top_outliers(
        model.residuals(sheets), "sheet_id", N_OUTLIERS, "student_id"
    )


def class_marks_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by the first component (overall ability) for each class."""
    roster = load_table(spark, data_dir, "roster")
    return pca.compute_class_explained_variance(
        roster, load_table(spark, data_dir, "exam_marks"), MARK_SHEETS
    )


def embedding_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA eigenvalues and cumulative explained variance for the embeddings."""
    return PrincipalComponents.fit(
        load_table(spark, data_dir, "embeddings"), EMBEDDINGS
    ).scree()


def review_term_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the review term counts."""
    reviews_path = table_path(data_dir, "reviews")
    return jobs.analyse_review_terms(
        spark, reviews_path, scratch_path(spark, "review-terms")
    )
