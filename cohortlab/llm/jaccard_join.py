"""Exact Jaccard self-join on word shingles, using pigeonhole filtering of parity sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, max_by

from cohortlab.llm.batches import to_list_array, per_text
from cohortlab.llm.components import connected_components
from cohortlab.llm.crowds import refine_buckets, with_roots
from cohortlab.llm.documents import (
    with_join_hint,
    select_id_and_text,
    row_key,
    deduplicate_by_row_key,
    anti_join_by_row_key,
)
from cohortlab.llm.key_table import KeyTable, Shard, stored_counts
from cohortlab.llm.parity_sketch import (
    Segments,
    Similarity,
    compute_fingerprints,
    compute_narrow_sketches,
)
from cohortlab.operators.joins import lookup_join, salted_join, tiled_join
from cohortlab.sources.scratch import materialize

_CANDIDATES_SCHEMA = "id bigint, size bigint, sketch array<bigint>, shingles array<bigint>, buckets array<bigint>"


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized intermediate tables for finding similar pairs (links) and their components.

    - ``classes``: ``(row_key, doc_id, n_shingles, class_id)`` for every row. Rows with identical
      shingle sets form an equivalence class. Its smallest id is the ``class_id``, and only that
      representative row is processed further.
    - ``repeated``: the ``row_key`` of each duplicated representative, which is processed only once.
    - ``candidates``: the classes that may have a match, with their sketches and shingles.
    - ``members``: ``(bucket, id, n_members)``. Any two linked classes share a bucket.

    Rows with a null id, null text or no words have no links. Rows that share an id are each
    compared by their own text, and classes with the same ``class_id`` are treated as linked.
    Other columns are ignored, and empty input produces empty results.
    """

    similarity: Similarity
    classes: DataFrame
    repeated: DataFrame
    candidates: DataFrame
    members: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, similarity: Similarity = Similarity()
    ) -> JaccardJoin:
        texts = select_id_and_text(docs)
        classes = _build_equivalence_classes(texts, similarity)
        counts = (
            classes.where("doc_id = class_id and n_shingles > 0")
            .groupBy("row_key")
            .count()
        )
        duplicate_keys = materialize(counts.where("count > 1").select("row_key"))
        representatives = anti_join_by_row_key(
            texts, classes.where("doc_id is null or doc_id != class_id")
        )
        candidates = _candidates(
            deduplicate_by_row_key(representatives, duplicate_keys), similarity
        )
        return cls(
            similarity,
            classes,
            duplicate_keys,
            candidates,
            _get_bucket_members(candidates),
        )

    def links(self) -> DataFrame:
        """Return all linked class pairs as ``(id, other_id, n_shared, n_union)``, smaller id first.

        Near-duplicates of a text are all linked pairwise; ``components`` avoids enumerating them.
        """
        singletons = self.members.selectExpr(
            "bucket", "id", "id as root", "true as outsider"
        )
        return self._verify(self._compare_in_tiles(singletons))

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, class_id, n_links)`` per row, counting exact duplicates as links."""
        valid = self.classes.where("n_shingles > 0 and class_id is not null")
        sizes = materialize(
            valid.groupBy("class_id").agg(count_distinct("doc_id").alias("n"))
        )
        edges = self.links().selectExpr(
            "stack(2, id, other_id, other_id, id) as (id, class_id)"
        )
        neighbors = lookup_join(
            materialize(edges), sizes, ["class_id"], "inner", ["id"]
        ).select("id", "n")
        partial_counts = sizes.selectExpr("class_id", "n - 1 as n").union(neighbors)
        totals = materialize(
            partial_counts.groupBy("class_id").agg(F.sum("n").alias("n"))
        )
        joined = lookup_join(self.classes, totals, ["class_id"], "left", ["row_key"])
        return joined.selectExpr("doc_id", "class_id", "coalesce(n, 0) as n_links")

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the smallest id in each connected component.

        Oversized buckets are first connected through hubs and split (see ``crowds``). Members still
        outside a bucket's largest component are then compared with the rest of the bucket, so no
        link that would merge two components is missed.
        """
        shingle_sets = self.candidates.select("id", "shingles")
        roots, buckets = refine_buckets(
            self.members, shingle_sets, self.similarity.percent
        )
        new_links = self._verify(
            self._compare_in_tiles(
                _filter_unresolved_buckets(with_roots(buckets, roots))
            )
        )
        edges = roots.union(new_links.select("id", "other_id"))
        final_roots = connected_components(edges).toDF("class_id", "root")
        joined = lookup_join(
            self.classes, final_roots, ["class_id"], "left", ["row_key"]
        )
        return joined.selectExpr(
            *self.classes.columns, "coalesce(root, class_id) as component_id"
        )

    def _compare_in_tiles(self, members: DataFrame) -> DataFrame:
        """Pair ``outsider`` rows with bucket members having another root and a similar sketch."""
        sketches = self.candidates.select("id", "size", "sketch")
        enriched = materialize(
            lookup_join(members, sketches, ["id"], "inner", ["bucket"])
        )
        others = _with_other_prefix(enriched).withColumnRenamed(
            "other_bucket", "bucket"
        )
        pairs = tiled_join(
            enriched.where("outsider"), others, ["bucket"], "id", "other_id"
        )
        pair_filter = "root != other_root and (id < other_id or not other_outsider)"
        return pairs.where(pair_filter).where(self._may_link())

    def _may_link(self) -> Column:
        """Build a filter for pairs whose size difference and Hamming distance allow a match."""
        percent = self.similarity.percent
        max_distance = f"(size + other_size) * {100 - percent} div {100 + percent}"
        # Unrolling this per sketch word would make the join's generated code too long to compile.
        bit_counts = "zip_with(sketch, other_sketch, (a, b) -> bit_count(a ^ b))"
        distance = f"aggregate({bit_counts}, 0, (total, bits) -> total + bits)"
        return expr(
            f"abs(size - other_size) <= {max_distance} and {distance} <= {max_distance}"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        joined = _join_pair_columns(
            _deduplicate_pairs(pairs), self.candidates.select("id", "size", "shingles")
        )
        overlaps = joined.selectExpr(
            "id",
            "other_id",
            "size + other_size as n_both",
            "explode(array(bigint(size(array_intersect(shingles, other_shingles))))) as n_shared",
        )
        counts = overlaps.selectExpr(
            "id", "other_id", "n_shared", "n_both - n_shared as n_union"
        )
        return counts.where(f"100 * n_shared >= {self.similarity.percent} * n_union")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with a null id or no words are always kept. Other exact duplicates are reduced to one row.
    """
    join = JaccardJoin.prepare(docs, similarity)
    duplicates = join.components().where("n_shingles > 0 and doc_id != component_id")
    return deduplicate_by_row_key(
        anti_join_by_row_key(docs, materialize(duplicates.select("row_key"))),
        join.repeated,
    )


def _build_equivalence_classes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        return pa.StructArray.from_arrays(
            [sets.sizes, compute_fingerprints(sets)], ["size", "fingerprint"]
        )

    fingerprint_col = per_text(
        fingerprint_batch, "struct<size: bigint, fingerprint: binary>"
    )
    fingerprinted = texts.select(row_key(texts), "doc_id", fingerprint_col.alias("set"))
    rows = materialize(fingerprinted.select("row_key", "doc_id", "set.*"))
    groups = rows.where("size > 0").groupBy("fingerprint")
    id_ranges = groups.agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = materialize(id_ranges.where("first_id < last_id").drop("last_id"))
    joined = lookup_join(rows, duplicates, ["fingerprint"], "left", ["doc_id"])
    class_id = "nvl2(doc_id, coalesce(first_id, doc_id), null) as class_id"
    return materialize(
        joined.selectExpr("row_key", "doc_id", "size as n_shingles", class_id)
    )


def _candidates(distinct_docs: DataFrame, similarity: Similarity) -> DataFrame:
    def filter_shared_keys(keys: np.ndarray, counts: np.ndarray) -> Shard:
        return Shard([keys[counts > 1], counts[counts > 1]])

    def build_rows(
        batch: pa.RecordBatch, segments: Segments, counts: np.ndarray
    ) -> pa.RecordBatch:
        buckets = similarity.join_keys(segments, counts)
        has_buckets = buckets.sizes > 0
        sets = segments.sets.where(has_buckets[segments.sets.owners])
        columns = {
            "id": batch["doc_id"],
            "size": sets.sizes,
            "sketch": to_list_array(compute_narrow_sketches(sets)),
            "shingles": sets.to_arrow(),
            "buckets": buckets.to_arrow(),
        }
        return pa.record_batch(columns).filter(has_buckets)

    frequencies = KeyTable.count(
        distinct_docs, similarity.segments, filter_shared_keys, stored_counts
    )
    return frequencies.consult(distinct_docs, build_rows, _CANDIDATES_SCHEMA)


def _get_bucket_members(candidates: DataFrame) -> DataFrame:
    """Return bucket members, keeping one bucket per member set since near-duplicates share many."""
    members = candidates.selectExpr("explode(buckets) as bucket", "id")
    signature = "struct(sum(hash(id)), bit_xor(xxhash64(id)), min(id)) as signature"
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n_members"), expr(signature)
    )
    by_signature = buckets.where("n_members > 1").groupBy("n_members", "signature")
    deduplicated = by_signature.agg(F.min("bucket").alias("bucket")).drop("signature")
    return materialize(
        lookup_join(members, materialize(deduplicated), ["bucket"], "inner", ["id"])
    )


def _filter_unresolved_buckets(members_with_roots: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest component."""
    members = materialize(members_with_roots)
    sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    stats = sizes.agg(
        max_by("root", "count").alias("main"), count("*").alias("n_parts")
    )
    unresolved = materialize(stats.where("n_parts > 1"))
    joined = lookup_join(members, unresolved, ["bucket"], "inner", ["id"])
    return joined.selectExpr("bucket", "id", "root", "root != main as outsider")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "least(id, other_id) as low", "greatest(id, other_id) as high"
    )
    return materialize(ordered.where("low < high").toDF("id", "other_id").distinct())


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _join_pair_columns(pairs: DataFrame, df: DataFrame) -> DataFrame:
    """Join ``df`` to both ids of each materialized pair, shuffling only the referenced rows."""
    joined = pairs
    for key, other_key, lookup_df in (
        ("id", "other_id", df),
        ("other_id", "id", _with_other_prefix(df)),
    ):
        referenced = lookup_df.join(
            with_join_hint(pairs.select(key).distinct()), key, "left_semi"
        )
        joined = salted_join(
            joined, referenced, [key], "inner", [other_key], probe=pairs
        )
    return joined
