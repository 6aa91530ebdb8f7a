from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cohortlab.jobs import components as jobs
from cohortlab.operators import pca, term_pca
from cohortlab.operators.term_pca import fit_term_components
from cohortlab.plans import components as queries
from tests import brute_force
from tests.support import (
    assert_rows,
    create_df,
    read_rows,
    settings,
    write_rows,
    write_tables,
)

# Five students' marks in four subjects.
FIVE_SHEETS = [
    [78, 85, 80, 82],
    [65, 70, 68, 72],
    [90, 92, 88, 91],
    [72, 75, 70, 74],
    [85, 88, 84, 86],
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def read_valid_sheets(data_dir):
    return [
        row
        for row in read_rows(data_dir, "exam_marks")
        if brute_force.is_valid_vector(row[2], 12)
    ]


def fit(spark, matrix):
    sheets_df = create_df(
        spark,
        "exam_marks",
        [(sheet_id, None, list(row)) for sheet_id, row in enumerate(matrix)],
    )
    return pca.PrincipalComponents.fit(
        sheets_df, pca.VectorColumn("marks", len(matrix[0]))
    )


def test_marks_pca_jobs_match_known_values(spark, tmp_path):
    rows = [
        (sheet_id, None, marks)
        for sheet_id, marks in enumerate([*FIVE_SHEETS, None, [1], [None] * 4])
    ]
    sheets_path = write_rows(tmp_path / "in", "exam_marks", rows)
    scores_df = jobs.analyse_marks(spark, sheets_path, str(tmp_path), subjects=4).drop(
        "student_id"
    )
    assert_rows(
        scores_df,
        enumerate([2.947974, -22.173837, 21.044107, -13.889055, 12.070811]),
        1e-6,
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_rows(
        read_output("means").drop("n_sheets"), enumerate([78.0, 82.0, 78.0, 81.0], 1)
    )
    first_row_df = read_output("covariance").where("subject_i = 1").drop("subject_i")
    assert_rows(first_row_df, enumerate([99.5, 90.0, 85.0, 78.5], 1))
    assert_rows(
        read_output("quarantine").select("sheet_id", "reason"),
        [
            (5, "no values"),
            (6, "not exactly 4 values"),
            (7, "a value is missing or not finite"),
        ],
    )
    scree = jobs.tabulate_scree(spark, sheets_path, str(tmp_path), subjects=4).collect()
    eigenvalues = [320.458599, 2.352863, 1.115730, 0.072808]
    assert [row.eigenvalue for row in scree] == pytest.approx(eigenvalues, abs=1e-6)


def test_components_scores_and_outliers_match_numpy(spark, filled_dir):
    sheet_ids, student_ids, marks = zip(*read_valid_sheets(filled_dir))
    centred = marks - np.mean(marks, axis=0)
    eigenvalues, components = brute_force.principal_components(centred)
    scores = centred @ components.T

    loadings = [
        (i + 1, j + 1, loading, eigenvalues[i])
        for (i, j), loading in np.ndenumerate(components)
    ]
    assert_rows(queries.marks_principal_components(spark, filled_dir), loadings)
    assert_rows(queries.marks_scree(spark, filled_dir), enumerate(eigenvalues, 1))
    assert_rows(
        queries.marks_first_scores(spark, filled_dir),
        zip(sheet_ids, student_ids, scores[:, 0]),
    )

    n_components = next(
        k for k in range(1, 13) if eigenvalues[:k].sum() >= 0.9 * eigenvalues.sum()
    )
    reduced = [
        (sheet_ids[i], j + 1, score)
        for (i, j), score in np.ndenumerate(scores[:, :n_components])
    ]
    assert_rows(queries.marks_reduced(spark, filled_dir), reduced)

    residuals = [float(row @ row - (row @ components[0]) ** 2) for row in centred]
    outliers = sorted(
        zip(residuals, sheet_ids, student_ids), key=lambda entry: (-entry[0], entry[1])
    )[:100]
    assert_rows(
        queries.marks_outlier_sheets(spark, filled_dir),
        [
            (sheet_id, rank, student_id, residual)
            for rank, (residual, sheet_id, student_id) in enumerate(outliers, 1)
        ],
    )


def test_embedding_scree_matches_numpy(spark, filled_dir):
    vectors = [
        v
        for _, v in read_rows(filled_dir, "embeddings")
        if brute_force.is_valid_vector(v, 64)
    ]
    eigenvalues, _ = brute_force.principal_components(np.array(vectors))
    eigenvalues = np.pad(eigenvalues, (0, 64 - len(eigenvalues)))
    expected = zip(
        range(1, 65), eigenvalues, np.cumsum(eigenvalues) / eigenvalues.sum()
    )
    assert_rows(queries.embedding_scree(spark, filled_dir), expected)


@pytest.mark.parametrize("n_sheets", [0, 1])
def test_fewer_than_two_sheets_have_no_components(spark, tmp_path, n_sheets):
    sheets = [(1, "S1", [50.0] * 12)][:n_sheets]
    data_dir = write_tables(tmp_path, exam_marks=sheets, roster=[(1, 1, "S1")])
    for query in (
        queries.marks_covariance,
        queries.marks_principal_components,
        queries.marks_first_scores,
        queries.marks_scree,
        queries.marks_reduced,
        queries.marks_outlier_sheets,
        queries.class_marks_pca,
        queries.embedding_scree,
    ):
        assert query(spark, data_dir).isEmpty()


def test_covariance_is_numerically_stable_with_large_offset(spark):
    matrix = np.random.default_rng(0).integers(0, 100, (500, 3)).astype(float)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        model = fit(spark, matrix + [1e9, 0, -1e9])
    assert model.covariance == pytest.approx(np.cov(matrix.T), abs=1e-5)


def test_identical_sheets_have_exactly_zero_variance(spark):
    assert_rows(
        fit(spark, [[0.1, 0.7]] * 9).scree(),
        [(1, 0.0, None), (2, 0.0, None)],
        tolerance=0,
    )


def test_first_loading_is_positive_when_magnitudes_tie(spark):
    first_component = fit(spark, [[0.1, 0.9], [0.7, 0.3], [0.3, 0.7]]).loadings[0]
    assert first_component == pytest.approx([0.5**0.5, -(0.5**0.5)])


def class_components_with_numpy(data_dir):
    members = {
        (class_id, student_id)
        for _, class_id, student_id in read_rows(data_dir, "roster")
    }
    sheets = [sheet for sheet in read_valid_sheets(data_dir) if sheet[1] is not None]
    for class_id in {class_id for class_id, _ in members}:
        marks = [
            marks
            for _, student_id, marks in sheets
            if (class_id, student_id) in members
        ]
        if len(marks) > 1:
            eigenvalues, _ = brute_force.principal_components(np.array(marks))
            variance_ratio = (
                eigenvalues[0] / eigenvalues.sum()
                if marks.count(marks[0]) < len(marks)
                else None
            )
            yield class_id, len(marks), eigenvalues[
                0
            ], eigenvalues.sum(), variance_ratio


def test_per_class_pca_matches_numpy(spark, filled_dir):
    assert_rows(
        queries.class_marks_pca(spark, filled_dir),
        class_components_with_numpy(filled_dir),
    )


@pytest.mark.usefixtures("tight_limits")
def test_classes_and_students_may_span_arrow_batches(spark, awkward_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        result_df = queries.class_marks_pca(spark, awkward_dir)
        assert_rows(result_df, class_components_with_numpy(awkward_dir))


def test_class_with_identical_sheets_has_null_variance_ratio(spark):
    roster_df = create_df(spark, "roster", [(1, 5, "S0"), (2, 5, "S1"), (3, 5, "S1")])
    sheets_df = create_df(
        spark,
        "exam_marks",
        [(sheet_id, f"S{sheet_id % 2}", [0.1] * 12) for sheet_id in range(77)],
    )
    result_df = pca.compute_class_explained_variance(
        roster_df, sheets_df, pca.MARK_SHEETS
    )
    assert_rows(result_df, [(5, 77, 0.0, 0.0, None)], tolerance=0)


def check_term_components(spark, texts):
    reviews_df = create_df(
        spark,
        "reviews",
        [(review_id, text, None) for review_id, text in enumerate(texts)],
    )
    model = fit_term_components(reviews_df, "review_id")
    bags_of_words = [Counter(brute_force.tokens(text)) for text in texts]
    terms = sorted(set().union(*bags_of_words))
    counts = np.array([[bag[term] for term in terms] for bag in bags_of_words], float)
    eigenvalues = np.linalg.svd(counts - counts.mean(axis=0), compute_uv=False) ** 2 / (
        len(texts) - 1
    )
    top_eigenvalues = np.pad(eigenvalues, (0, 3))[: min(3, len(terms))]

    spectrum = sorted(model.spectrum.collect())
    assert [row.eigenvalue for row in spectrum] == pytest.approx(
        top_eigenvalues, rel=1e-3
    )
    variance_ratios = top_eigenvalues / eigenvalues.sum()
    assert [row.variance_share for row in spectrum] == pytest.approx(
        variance_ratios, rel=1e-3
    )
    flat_loadings = [row.loading for row in sorted(model.loadings.collect())]
    loadings = np.reshape(flat_loadings, (len(terms), -1))
    assert loadings.T @ loadings == pytest.approx(
        np.eye(len(top_eigenvalues)), abs=1e-6
    )
    assert (counts @ loadings).var(axis=0, ddof=1) == pytest.approx(
        top_eigenvalues, rel=1e-3, abs=1e-9
    )
    return [row.eigenvalue for row in spectrum]


def test_term_components_match_numpy(spark, filled_dir):
    check_term_components(
        spark, [text for _, text, _ in read_rows(filled_dir, "reviews")]
    )


def generate_uniform_texts():
    rng = random.Random(0)
    return [" ".join(f"w{rng.randrange(150)}" for _ in range(20)) for _ in range(400)]


@pytest.mark.parametrize(
    "texts",
    [
        pytest.param(["aa", "aa aa aa", None], id="one term"),
        pytest.param(["aa bb cc dd", "ee aa aa"], id="two texts"),
        pytest.param([f"w{i}" for i in range(40)], id="equal eigenvalues"),
        pytest.param(generate_uniform_texts(), id="flat spectrum"),
        pytest.param(
            [*generate_uniform_texts()[:60], "echo " * 12_000], id="one giant component"
        ),
    ],
)
def test_term_components_match_numpy_for_edge_case_spectra(spark, texts):
    check_term_components(spark, texts)


def generate_texts_with_high_variance_terms():
    texts = enumerate(generate_uniform_texts())
    return [
        f"{'aa ' * (n % 9)}{'bb ' * (n % 7)}{'cc ' * (n % 5)}{text}"
        for n, text in texts
    ]


@pytest.mark.parametrize("bound, size", [("_SLAB_CELLS", 700), ("_SLAB_TERMS", 140)])
def test_term_components_are_independent_of_block_boundaries(
    spark, monkeypatch, bound, size
):
    monkeypatch.setattr(term_pca, bound, size)
    monkeypatch.setattr(term_pca, "_TEXTS_PER_PRODUCT", 7)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        check_term_components(
            spark, [None, *generate_texts_with_high_variance_terms(), "?"]
        )


@pytest.mark.usefixtures("tight_limits")
def test_term_pca_iterations_do_not_explode_term_counts(spark, written_plans):
    check_term_components(spark, generate_texts_with_high_variance_terms())
    assert sum("Generate inline" in plan for plan in written_plans) == 1


def generate_texts_with_low_variance_passage(
    n_texts, passage_text_ids, passage_length, high_variance_terms
):
    """Generate texts where many low-variance terms form the first component, masked by a few high-variance terms."""
    passage = " ".join(f"shared{word_id}" for word_id in range(passage_length))
    unique_texts = (
        " ".join(f"own{text_id}x{word_id}" for word_id in range(100))
        for text_id in range(n_texts)
    )
    base_texts = [
        f"{text} {passage * (text_id in passage_text_ids)}"
        for text_id, text in enumerate(unique_texts)
    ]
    suffix_options = (
        ("", f"{term} " * repeats) for term, repeats in high_variance_terms.items()
    )
    return [" ".join(parts) for parts in product(base_texts, *suffix_options)]


def test_finds_component_of_low_variance_terms(spark):
    texts = generate_texts_with_low_variance_passage(
        100, range(10), 200, {"aa": 7, "bb": 6, "cc": 5}
    )
    eigenvalues = check_term_components(spark, texts)
    assert eigenvalues == pytest.approx([19.024, 12.265, 9.011], rel=1e-3)


@pytest.mark.parametrize("seed", range(2))
def test_finds_component_of_low_variance_terms_in_random_corpus(spark, seed):
    rng = random.Random(seed)
    high_variance_terms = {
        f"loud{rng.randrange(10**6)}": rng.randint(4, 8) for _ in range(4)
    }
    text_ids = rng.sample(range(30), rng.randint(2, 6))
    length = rng.randint(150, 400)
    check_term_components(
        spark,
        generate_texts_with_low_variance_passage(
            30, text_ids, length, high_variance_terms
        ),
    )


@pytest.mark.parametrize("texts", [[], ["aa bb"], ["aa bb bb"] * 7, [None, "?"]])
def test_texts_without_variance_have_no_components(spark, tmp_path, texts):
    reviews = [(review_id, text, None) for review_id, text in enumerate(texts)]
    assert queries.review_term_pca(
        spark, write_tables(tmp_path, reviews=reviews)
    ).isEmpty()
