"""Executor-side nearest neighbour search using pivot permutations and inverted files."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from cohortlab.llm.batches import to_matrix
from cohortlab.llm.words import ranges, salted_hash

_MATCH_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_ROWS_PER_MATMUL = 512
_MIN_RERANKED_PER_RESULT = 8
_MAX_FILES_READ = 4096


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade search cost against recall.

    A query reads one inverted file per combination of ``depth`` of its ``probes`` nearest pivots.
    ``share`` is the fraction of candidates to rerank in each tile.
    """

    probes: int
    share: float = 0.1
    depth: int = 1

    @property
    def n_files(self) -> int:
        return math.comb(self.probes, self.depth)

    @property
    def is_practical(self) -> bool:
        """Whether a query has few enough files to enumerate, or must read fewer, larger ones."""
        return self.depth == 1 or self.n_files <= _MAX_FILES_READ

    def raised(self, n_pivots: int) -> SearchParams:
        """Return parameters with higher recall, or the same ones once the search is exhaustive."""
        probes = min(math.ceil(1.25 * self.probes), n_pivots)
        rerank_fraction = min(3 * self.share, 1)
        expanded = SearchParams(probes, rerank_fraction, self.depth)
        return (
            expanded
            if expanded.is_practical
            else SearchParams(self.probes, rerank_fraction, self.depth - 1)
        )


@dataclass(frozen=True)
class InvertedFileSearch:
    """Top-``k`` search over inverted files. ``file_sizes`` gives each single-pivot file's size."""

    pivots: np.ndarray
    file_sizes: np.ndarray
    files_per_vector: int
    k: int
    effort: SearchParams

    def files(self, pivot_order: np.ndarray) -> np.ndarray:
        """Return the file ids to probe, adding more at depth 1 if needed to get ``k`` results."""
        probes = self.effort.probes
        min_postings = (self.k + 1) * self.files_per_vector
        if self.effort.depth > 1:
            return self._codes[pivot_order[self._subsets]].sum(axis=1)
        if self.file_sizes[pivot_order[:probes]].sum() < min_postings:
            probes = (
                np.searchsorted(np.cumsum(self.file_sizes[pivot_order]), min_postings)
                + 1
            )
        return self._codes[pivot_order[:probes]]

    def in_tile(self, queries: pa.Table, postings: pa.Table) -> pa.Table:
        """Return each query's top ``k`` matches in ``postings``.

        Candidates are shortlisted by footrule distance, then reranked by cosine similarity.
        """
        if not len(queries) or not len(postings):
            return pa.table(_to_record_batch([]))
        postings, matches = postings.sort_by("file"), []
        ids = np.asarray(postings["vec_id"])
        unit_vectors = normalize_vectors(postings["embedding"])
        permutations = to_matrix(postings["permutation"], np.intp)
        file_ids = np.asarray(postings["file"])
        query_vectors = normalize_vectors(queries["embedding"])
        orders = rank_pivots(query_vectors, self.pivots)
        for query_id, query, order in zip(
            queries["vec_id"].to_pylist(), query_vectors, orders
        ):
            files = self.files(order)
            starts, ends = (
                np.searchsorted(file_ids, files, side) for side in ("left", "right")
            )
            rows = ranges(starts, ends - starts)
            rows = rows[ids[rows] != query_id]
            rows = rows[self._shortlisted(footrule_distance(order, permutations[rows]))]
            matches += _rerank(query_id, query, ids[rows], unit_vectors[rows], self.k)
        return pa.table(_to_record_batch(matches))

    @cached_property
    def _codes(self) -> np.ndarray:
        return hash_pivots(len(self.pivots))

    @cached_property
    def _subsets(self) -> np.ndarray:
        ranks = range(min(self.effort.probes, len(self.pivots)))
        depth = self.effort.depth
        return np.array([*combinations(ranks, depth)], int).reshape(-1, depth)

    def _shortlisted(self, distances: np.ndarray) -> np.ndarray:
        target_size = math.ceil(self.effort.share * len(distances))
        shortlist_size = max(target_size, _MIN_RERANKED_PER_RESULT * self.k)
        return distances <= np.sort(distances)[:shortlist_size].max(initial=0)


def hash_pivots(n_pivots: int) -> np.ndarray:
    """Return a 56-bit hash per pivot. An inverted file's id is the sum of its pivots' hashes."""
    return (
        salted_hash(np.arange(n_pivots, dtype=np.uint64), 1) >> np.uint64(8)
    ).astype(np.int64)


def footrule_distance(pivot_order: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the Spearman footrule distance between each permutation and ``pivot_order``."""
    ranks = np.empty(len(pivot_order), np.int32)
    ranks[pivot_order] = np.arange(len(pivot_order))
    rank_diffs = ranks.take(permutations, mode="clip")
    rank_diffs -= np.arange(rank_diffs.shape[1], dtype=np.int32)
    return np.einsum("ij->i", np.abs(rank_diffs, out=rank_diffs))


def exact_neighbours(
    queries: pa.Table, vectors: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest neighbours in ``vectors`` by brute force."""
    ids = np.asarray(vectors["vec_id"])
    unit_vectors = normalize_vectors(vectors["embedding"])
    query_vectors = normalize_vectors(queries["embedding"])
    matches = []
    for query_id, query, scores in zip(
        queries["vec_id"].to_pylist(), query_vectors, query_vectors @ unit_vectors.T
    ):
        candidates = np.flatnonzero(ids != query_id)
        rows = candidates[
            scores[candidates] >= np.sort(scores[candidates])[-k:].min(initial=1) - 1e-9
        ]
        matches += _rerank(query_id, query, ids[rows], unit_vectors[rows], k)
    return _to_record_batch(matches)


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized embeddings in double precision."""
    vectors = to_matrix(embeddings)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def rank_pivots(unit_vectors: np.ndarray, pivots: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all pivot indices for each vector, ordered from nearest to farthest."""
    for cosines in _iter_cosine_similarities(unit_vectors, pivots):
        yield from np.argsort(-cosines, axis=1)


def fit_pivots(unit_vectors: np.ndarray, n_pivots: int, n_iter: int = 3) -> np.ndarray:
    """Fit pivots with a few iterations of spherical k-means to balance the inverted file sizes."""
    pivots = np.unique(unit_vectors[:n_pivots].astype(np.float32), axis=0)
    for _ in range(n_iter):
        nearest = np.concatenate(
            [
                cosines.argmax(axis=1)
                for cosines in _iter_cosine_similarities(unit_vectors, pivots)
            ]
        )
        sums = 1e-3 * pivots.astype(float)
        np.add.at(sums, nearest, unit_vectors)
        pivots = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
    return pivots


def _iter_cosine_similarities(
    unit_vectors: np.ndarray, pivots: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(unit_vectors), _ROWS_PER_MATMUL):
        yield unit_vectors[start : start + _ROWS_PER_MATMUL].astype(
            np.float32
        ) @ pivots.T


def _rerank(
    query_id: int, query: np.ndarray, ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> list:
    """Return the top ``k`` matches by cosine similarity, deduplicated by id.

    Uses row sums instead of a matrix product so identical vectors get exactly the same score.
    """
    scores = (unit_vectors * query).sum(axis=1)
    top_k = {}
    for row in np.lexsort((ids, -scores)):
        top_k.setdefault(int(ids[row]), float(scores[row]))
        if len(top_k) == k:
            break
    return [(query_id, vec_id, score) for vec_id, score in top_k.items()]


def _to_record_batch(matches: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(matches, _MATCH_TYPE))
