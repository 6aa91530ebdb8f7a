"""Principal component analysis (PCA) jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.pca import MARK_SHEETS, PrincipalComponents
from cohortlab.operators.term_pca import fit_term_components
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import scratch_scope
from cohortlab.sources.tables import read_table

_SUBJECT_NAMES = {
    "feature": "subject",
    "feature_i": "subject_i",
    "feature_j": "subject_j",
    "mean": "subject_mean",
    "n_rows": "n_sheets",
}


def rename_feature_columns(df: DataFrame) -> DataFrame:
    """Rename generic PCA output columns to their subject and mark sheet equivalents."""
    return df.toDF(*(_SUBJECT_NAMES.get(name, name) for name in df.columns))


def analyse_marks(
    spark: SparkSession, exam_marks: str, output: str, subjects: int = MARK_SHEETS.width
) -> DataFrame:
    """Fit PCA on the mark sheets and project each sheet onto the first component.

    Writes ``means``, ``covariance``, ``components`` and ``scores``. Invalid sheets go to
    ``quarantine``.
    """
    sheets_df = read_table(spark, exam_marks, "exam_marks")
    vector_spec = replace(MARK_SHEETS, width=subjects)
    model = PrincipalComponents.fit(sheets_df, vector_spec)
    folder = OutputFolder(output)
    folder.write("quarantine", vector_spec.unusable(sheets_df))
    folder.write_summary("means", rename_feature_columns(model.means()))
    folder.write_summary("covariance", rename_feature_columns(model.covariances()))
    folder.write_summary("components", rename_feature_columns(model.components()))
    scores_df = model.scores(sheets_df, 1).selectExpr(
        "sheet_id", "student_id", "pc1 as pc1_score"
    )
    return folder.write("scores", scores_df)


def tabulate_scree(
    spark: SparkSession, exam_marks: str, output: str, subjects: int = MARK_SHEETS.width
) -> DataFrame:
    """Write the mark sheets' sorted eigenvalues to ``scree`` to help choose a component count."""
    sheets_df = read_table(spark, exam_marks, "exam_marks")
    model = PrincipalComponents.fit(sheets_df, replace(MARK_SHEETS, width=subjects))
    return OutputFolder(output).write_summary("scree", model.scree())


def analyse_review_terms(
    spark: SparkSession, reviews: str, output: str, components: int = 3
) -> DataFrame:
    """Compute the top principal components of the reviews' term counts.

    Writes ``spectrum`` and per-term ``loadings``.
    """
    folder = OutputFolder(output)
    with scratch_scope(spark):
        pca = fit_term_components(
            read_table(spark, reviews, "reviews"), "review_id", components
        )
        folder.write("loadings", pca.loadings)
        return folder.write_summary("spectrum", pca.spectrum)
