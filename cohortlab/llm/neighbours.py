"""Approximate cosine nearest neighbours using a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots in order and added to the inverted files of the
first few. A query probes the inverted files of its own nearest pivots, ranks candidates by the
Spearman footrule distance between permutations, and reranks the best by exact cosine similarity.

The number of pivots is capped, but the number of inverted files is not. At greater depths, a file
is keyed by several pivots: a permutation prefix plus one of the next few pivots. Tuning selects
these finer-grained files whenever they reduce the search cost.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from cohortlab.llm.batches import sum_over_partitions
from cohortlab.llm.permutations import (
    SearchParams,
    InvertedFileSearch,
    exact_neighbours,
    fit_pivots,
    hash_pivots,
    rank_pivots,
    normalize_vectors,
)
from cohortlab.operators.joins import lookup_join
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import collect_at_most, typed_literal, create_small_df

MAX_LENGTHS = 4096
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_NEIGHBOURS_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, measured_recall double"
)


@dataclass(frozen=True)
class IndexOptions:
    """Settings for a permutation index.

    Up to ``max_pivots`` pivots are fitted on at most ``max_sample`` vectors, but all vectors are
    indexed. Each permutation is truncated to ``prefix`` pivots and added to ``files_per_vector``
    inverted files, each keyed by up to ``max_depth`` pivots. A task holds about ``tile_rows``
    postings and as many queries at a time, regardless of skew.
    """

    max_pivots: int = 2048
    max_sample: int = 16_384
    prefix: int = 64
    files_per_vector: int = 4
    max_depth: int = 5
    tile_rows: int = 16_384

    def __post_init__(self):
        if (
            self.max_pivots > np.iinfo(np.int16).max
            or self.files_per_vector > self.prefix
        ):
            raise ValueError(f"cannot index with {self}")


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm ``pivots``, materialized ``entries`` with permutations, and per-pivot file sizes.

    Rows are skipped if the ID is null or the vector is null, all zeros, or has a null or non-finite
    component. The remaining vectors must have the same dimension. Results are deduplicated by ID,
    keeping the highest score. Other columns are ignored, and empty input gives empty results.
    """

    options: IndexOptions
    pivots: np.ndarray
    entries: DataFrame
    file_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, options: IndexOptions = IndexOptions()
    ) -> PermutationIndex:
        """Build an index over the valid, deduplicated ``(vec_id, embedding)`` rows."""
        valid_df = materialize(_filter_valid_vectors(vectors).distinct())
        dim, *other_dims = _lengths(valid_df) or [1]
        if other_dims:
            raise ValueError(
                f"one index cannot hold vectors of lengths {[dim, *other_dims]}"
            )
        n_rows = valid_df.count()
        sample = _sample(valid_df, n_rows, options.max_sample).toArrow()["embedding"]
        n_pivots = min(options.max_pivots, 8 * math.isqrt(n_rows) + 1)
        pivots = fit_pivots(
            normalize_vectors(sample) if len(sample) else np.eye(1, dim), n_pivots
        )

        def compute_permutations(embeddings: pa.Array) -> pa.Array:
            permutations = rank_pivots(normalize_vectors(embeddings), pivots)
            return pa.array(
                [perm[: options.prefix].astype(np.int16) for perm in permutations]
            )

        permutation = arrow_udf(compute_permutations, "array<smallint>")("embedding")
        entries = materialize(valid_df.withColumn("permutation", permutation))
        postings_df = entries.select(
            explode(F.slice("permutation", 1, options.files_per_vector))
        )
        file_sizes = np.zeros(len(pivots), np.int64)
        for pivot, count in postings_df.groupBy("col").count().collect():
            file_sizes[pivot] = count
        return cls(options, pivots, entries, file_sizes)

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``.

        Self-matches are excluded and ties are broken by the smaller ID. Regardless of ``params``,
        the search expands to more and larger inverted files until it has ``k`` results or runs out
        of candidates. Queries whose dimension differs from the index return no results.
        """
        results_df = self._search_files(self._comparable(queries), k, params)
        if params.depth == 1:
            return results_df
        results_df = materialize(results_df)
        complete_ids = results_df.where(f"rank = {k}").select("query_id")
        valid_queries = self._comparable(queries)
        retry_df = materialize(
            valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if retry_df.isEmpty():
            return results_df
        retry_params = SearchParams(params.probes, params.share, params.depth - 1)
        return results_df.join(complete_ids, "query_id", "left_semi").union(
            self.search(retry_df, k, retry_params)
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        max_queries: int = 256,
    ) -> tuple[SearchParams, float]:
        """Return search parameters that reach ``target_recall``, along with the measured recall.

        Ground truth is computed by brute force over all rows for at most ``max_queries`` queries.
        The true neighbours' inverted files determine candidate parameters for each depth. The
        candidate with the lowest read cost is increased until a search meets the target. Warns if
        the target cannot be reached.
        """
        valid_queries = self._comparable(queries)
        sample_df = materialize(
            _sample(valid_queries, valid_queries.count(), max_queries)
        )
        query_table = sample_df.toArrow()
        ground_truth = (
            self._brute_force(query_table, k).collect() if len(query_table) else []
        )
        if not ground_truth:
            return SearchParams(len(self.pivots)), 1.0
        params, *deeper_params = candidates = list(
            self._suggested_efforts(query_table, ground_truth, (1 + target_recall) / 2)
        )
        if deeper_params:
            costs = self.postings_read(query_table, k, candidates) + [
                c.n_files for c in candidates
            ]
            params = candidates[costs.argmin()]
        true_pairs = {(row.query_id, row.vec_id) for row in ground_truth}
        while True:
            results = (
                self.search(sample_df, k, params).select("query_id", "vec_id").collect()
            )
            recall = len(true_pairs.intersection(map(tuple, results))) / len(true_pairs)
            if recall >= target_recall:
                return params, recall
            if (next_params := params.raised(len(self.pivots))) == params:
                warnings.warn(
                    f"the greatest effort has a recall of {recall:.3f}, not {target_recall}"
                )
                return params, recall
            params = next_params

    def postings_read(
        self, queries: pa.Table, k: int, candidates: Sequence[SearchParams]
    ) -> np.ndarray:
        """Return the mean postings read per query for each parameter set, on a bounded sample."""
        permutations = list(
            rank_pivots(normalize_vectors(queries["embedding"]), self.pivots)
        )
        searches = (self._file_search(k, params) for params in candidates)
        probed_files = [
            np.sort(np.concatenate([*map(search.files, permutations)]))
            for search in searches
        ]

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for i, (probed, files) in enumerate(zip(probed_files, batch.columns)):
                file_keys = np.asarray(files.flatten())
                n_reads = probed.searchsorted(file_keys, "right") - probed.searchsorted(
                    file_keys
                )
                total[i] += n_reads.sum()

        columns = (
            self._files(params.depth).alias(str(n))
            for n, params in enumerate(candidates)
        )
        return sum_over_partitions(
            self.entries.select(*columns), accumulate, (len(candidates),)
        ) / len(queries)

    def _suggested_efforts(
        self, queries: pa.Table, ground_truth: Sequence[Row], coverage: float
    ) -> Iterator[SearchParams]:
        """Yield per-depth parameters that probe a ``coverage`` fraction of the true neighbours."""
        permutations = rank_pivots(normalize_vectors(queries["embedding"]), self.pivots)
        ranks_by_query = dict(
            zip(queries["vec_id"].to_pylist(), map(np.argsort, permutations))
        )
        ranks = np.array(
            [ranks_by_query[row.query_id][row.permutation] for row in ground_truth]
        )
        for prefix_len in range(min(self.options.max_depth, ranks.shape[1])):
            suffix_rank = ranks[
                :, prefix_len : prefix_len + self.options.files_per_vector
            ].min(axis=1)
            min_probes = (
                np.maximum(ranks[:, :prefix_len].max(axis=1, initial=0), suffix_rank)
                + 1
            )
            params = SearchParams(
                int(np.quantile(min_probes, coverage, method="higher")),
                depth=prefix_len + 1,
            )
            if params.is_practical:
                yield params

    def _search_files(
        self, queries: DataFrame, k: int, params: SearchParams
    ) -> DataFrame:
        """Search the inverted files at a single depth.

        Small files share a bucket (the ``shelf`` column), and a query is sent once to each bucket
        it probes. Oversized buckets are split into tiles.
        """
        search = self._file_search(k, params)
        n_buckets = int(self.file_sizes.sum()) // self.options.tile_rows + 1

        def assign_buckets(embeddings: pa.Array) -> pa.Array:
            permutations = rank_pivots(normalize_vectors(embeddings), search.pivots)
            return pa.array(
                [np.unique(search.files(perm) % n_buckets) for perm in permutations]
            )

        def search_tile(tile_queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
            return search.in_tile(tile_queries, tile_postings)

        buckets = arrow_udf(assign_buckets, "array<bigint>")("embedding")
        routed_df = materialize(queries.withColumn("shelves", buckets))
        probes_df = routed_df.select(
            "vec_id", "embedding", explode("shelves").alias("shelf")
        )
        exploded_df = self.entries.withColumn(
            "file", explode(self._files(params.depth))
        )
        postings_df = exploded_df.withColumn("shelf", col("file") % n_buckets)
        grids_df = _compute_tile_grids(probes_df, postings_df, self.options.tile_rows)
        grouped_postings = _group_by_tile(postings_df, grids_df, "column", "row")
        tiles = _group_by_tile(probes_df, grids_df, "row", "column").cogroup(
            grouped_postings
        )
        return _select_top_k(tiles.applyInArrow(search_tile, _MATCHES_SCHEMA), k)

    def _files(self, depth: int) -> Column:
        """Return the keys of the inverted files that contain each entry at the given depth."""
        hashes = typed_literal(hash_pivots(len(self.pivots)).tolist(), "array<bigint>")
        prefix_hash = sum(hashes[col("permutation")[pos]] for pos in range(depth - 1))
        suffix_pivots = F.slice("permutation", depth, self.options.files_per_vector)
        return transform(suffix_pivots, lambda pivot: prefix_hash + hashes[pivot])

    def _file_search(self, k: int, params: SearchParams) -> InvertedFileSearch:
        return InvertedFileSearch(
            self.pivots, self.file_sizes, self.options.files_per_vector, k, params
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return _filter_by_dimension(queries, self.pivots.shape[1]).distinct()

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact neighbours of a bounded query set, each with its permutation."""

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (exact_neighbours(queries, batch, k) for batch in batches)

        top_k_df = _select_top_k(
            self.entries.select("vec_id", "embedding").mapInArrow(
                search_batches, _MATCHES_SCHEMA
            ),
            k,
        )
        joined_df = self.entries.join(broadcast(top_k_df), "vec_id")
        return joined_df.select("query_id", "vec_id", "permutation")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Index ``vectors``, tune against brute force, and return each query's top ``k`` neighbours.

    Cosine similarity requires equal dimensions, so a separate index is built per query dimension.
    Each result row includes the ``measured_recall`` from tuning its index.
    """
    results_df = create_small_df(vectors.sparkSession, [], _NEIGHBOURS_SCHEMA)
    for dim in _lengths(_filter_valid_vectors(queries)):
        index = PermutationIndex.build(_filter_by_dimension(vectors, dim), options)
        params, recall = index.tune(queries, k)
        results_df = results_df.union(
            index.search(queries, k, params).select("*", lit(recall))
        )
    return results_df


def _lengths(vectors: DataFrame) -> list[int]:
    dims_df = vectors.select(size("embedding")).distinct()
    return sorted(
        dim for (dim,) in collect_at_most(dims_df, MAX_LENGTHS, "vector lengths")
    )


def _filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    return _filter_valid_vectors(vectors).where(size("embedding") == dim)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.where(f"vec_id is not null and {is_valid}")


def _sample(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hashes, pre-filtering to keep the sort small."""
    approx_rank = (xxhash64("vec_id", "embedding") / 2.0**64 + 0.5) * n_rows
    return df.where(approx_rank <= 2 * limit + 64).orderBy(approx_rank).limit(limit)


def _compute_tile_grids(
    probes_df: DataFrame, postings_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Compute the number of query (``row``) and posting (``column``) splits per oversized bucket."""
    tagged_df = probes_df.selectExpr("shelf", "true as is_query").union(
        postings_df.selectExpr("shelf", "false")
    )
    grids_df = tagged_df.groupBy("shelf").agg(
        expr(f"int(round(count_if(is_query) / {tile_rows})) as row"),
        expr(f"int(round(count_if(not is_query) / {tile_rows})) as column"),
    )
    return materialize(grids_df.where("row > 1 or column > 1"))


def _group_by_tile(
    df: DataFrame, grids_df: DataFrame, salt_axis: str, replica_axis: str
) -> GroupedData:
    """Group by tile, salting rows on one axis of the bucket's grid and replicating on the other."""
    joined_df = lookup_join(df, grids_df, ["shelf"], "left", ["vec_id"])
    n_salts, n_replicas = (greatest(axis, lit(1)) for axis in (salt_axis, replica_axis))
    salted_df = joined_df.withColumn(
        salt_axis, pmod(F.hash("vec_id", "embedding"), n_salts)
    )
    replicated_df = salted_df.withColumn(
        replica_axis, explode(sequence(lit(0), n_replicas - 1))
    )
    return replicated_df.groupBy("shelf", "row", "column")


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query, deduplicated by ``vec_id``.

    ``dense_rank`` gives duplicate results the same rank, so tasks can prune before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k_df = matches_df.withColumn("rank", dense_rank().over(window)).where(
        f"rank <= {k}"
    )
    deduped_df = top_k_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduped_df.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
