from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm.batches import to_list_array
from cohortlab.llm.neighbours import IndexOptions, PermutationIndex, nearest_neighbours
from cohortlab.llm.permutations import SearchParams, footrule_distance
from cohortlab.sources.small import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows


def table(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(matrix: np.ndarray, query_stride: int) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = []
    for query in range(0, len(unit_vectors), query_stride):
        scores = (unit_vectors * unit_vectors[query]).sum(axis=1)
        order = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ]
        rows += [
            (query, rank, row, float(scores[row]))
            for rank, row in enumerate(order[:5], 1)
        ]
    return rows


def test_footrule_distance_sums_rank_displacements():
    order = np.array([2, 0, 3, 1])
    permutations = np.array([[2, 0], [0, 2], [1, 3]])
    assert footrule_distance(order, permutations).tolist() == [0, 2, 4]


@pytest.mark.parametrize(
    "crowd", [0, 1500], ids=["no structure", "a third nearly equal"]
)
def test_recall_against_brute_force(spark, crowd):
    matrix = np.random.default_rng(0).normal(size=(4500, 48))
    matrix[:crowd] = matrix[-1] + 0.01 * matrix[:crowd]
    vectors = table(spark, enumerate(matrix.tolist()))
    actual = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    expected = {
        (query, row): score
        for query, _, row, score in brute_force_neighbours(matrix, 10)
    }
    hits = {
        (query, row): score
        for query, _, row, score, _ in actual
        if (query, row) in expected
    }
    assert len(actual) == len(expected)
    assert len(hits) >= 0.9 * len(expected)
    assert actual[0].measured_recall == pytest.approx(
        len(hits) / len(expected), abs=0.03
    )
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, abs=1e-12)


def test_exhaustive_search_is_exact_with_small_tiles_and_breaks_ties_by_lowest_id(
    spark,
):
    matrix = np.random.default_rng(1).normal(size=(300, 8))
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    index = PermutationIndex.build(vectors, IndexOptions(max_sample=50, tile_rows=40))
    queries = vectors.where("vec_id % 2 = 0")
    assert index.entries.count() == 300
    assert_rows(
        index.search(queries, 5, SearchParams(50, share=1)),
        brute_force_neighbours(matrix, 2),
    )
    assert index.search(queries, 5, SearchParams(1, share=0)).count() == 5 * 150


def test_invalid_vectors_are_excluded(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [3e-300, 4e-300]),
        (1, [3e-300, 4e-300]),
        (2, [-1.0, 0.0]),
    ]
    vectors = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 3)]
    )
    actual = nearest_neighbours(vectors, vectors.where("vec_id not in (1, 2)"), 5)
    assert_rows(actual, [(0, 1, 1, 0.6, 1.0), (0, 2, 2, -1.0, 1.0)])


def test_search_compares_only_vectors_of_same_dimension(spark):
    matrix_8d, matrix_6d = (
        np.random.default_rng(3).normal(size=shape) for shape in ((100, 8), (60, 6))
    )
    vectors = table(spark, enumerate([*matrix_8d.tolist(), *matrix_6d.tolist(), [1.0]]))
    actual = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
    expected_6d = [
        (query + 100, rank, row + 100, score)
        for query, rank, row, score in brute_force_neighbours(matrix_6d, 50)
    ]
    assert_rows(
        actual.drop("measured_recall"),
        brute_force_neighbours(matrix_8d, 50) + expected_6d,
    )


def test_queries_with_too_few_candidates_fall_back_to_coarser_posting_lists(spark):
    matrix = np.random.default_rng(4).normal(size=(200, 16))
    vectors = table(spark, enumerate(matrix.tolist()))
    actual = PermutationIndex.build(vectors).search(
        vectors, 5, SearchParams(3, depth=2)
    )
    assert_rows(actual.groupBy("rank").count(), [(rank, 200) for rank in range(1, 6)])


def test_scan_fraction_decreases_as_clustered_data_grows_with_capped_pivots(spark):
    rng, scan_fractions = np.random.default_rng(5), []
    for n_rows in (400, 40_000):
        centroids = rng.normal(size=(n_rows // 20, 32))
        matrix = np.repeat(centroids, 20, axis=0) + 0.1 * rng.normal(size=(n_rows, 32))
        rows = pa.table(
            {"vec_id": np.arange(n_rows), "embedding": to_list_array(matrix)}
        )
        vectors, query_stride = spark.createDataFrame(rows), n_rows // 200
        queries = vectors.where(f"vec_id % {query_stride} = 0")
        index = PermutationIndex.build(vectors, IndexOptions(max_pivots=64))
        params, _ = index.tune(queries, 5)
        scan_fractions += [
            *index.postings_read(queries.toArrow(), 5, [params]) / n_rows
        ]
    expected = {
        (query, row)
        for query, _, row, _ in brute_force_neighbours(matrix, query_stride)
    }
    actual = {
        (query, row) for query, _, row, _ in index.search(queries, 5, params).collect()
    }
    assert len(actual & expected) >= 0.9 * len(expected)
    assert params.depth > 1 and scan_fractions[1] < scan_fractions[0] / 4, (
        params,
        scan_fractions,
    )


def test_duplicate_rows_do_not_displace_other_neighbours(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(12, 8)).tolist()))
    vectors = table(spark, rows + rows[:1] * 200)
    index = PermutationIndex.build(vectors, IndexOptions(files_per_vector=1))
    actual = index.search(vectors.where("vec_id = 0"), 5, SearchParams(1))
    assert sorted(row.rank for row in actual.collect()) == [1, 2, 3, 4, 5]
    assert index.entries.count() == len(rows)


def test_single_vector_has_no_neighbours(spark):
    vectors = table(spark, [(0, [1.0])])
    assert nearest_neighbours(vectors, vectors, 5).isEmpty()
