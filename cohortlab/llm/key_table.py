"""Aggregate statistics for 64-bit keys over a corpus, then look them up for each text.

Keys are shuffled as sorted NumPy blocks rather than rows. They are deduplicated within each block,
so hot keys cause no skew. The table is sharded by key range. The number of shards grows with the
corpus, but the number of messages per block stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from cohortlab.llm.documents import (
    semi_join_by_row_key,
    row_key,
    total_text_bytes,
    anti_join_by_row_key,
)
from cohortlab.llm.key_codec import pack, unpack, unpack_sorted
from cohortlab.llm.key_routes import MESSAGE_SCHEMA, RoutingHop, to_message_batch
from cohortlab.llm.memory import release_freed_memory
from cohortlab.llm.words import split_batches
from cohortlab.sources.scratch import materialize

TABLE_LIMIT_SETTING = "spark.cohortlab.llm.broadcastTableBytes"
SHARD_TEXT_SETTING = "spark.cohortlab.llm.textBytesPerShard"
DEFAULT_TABLE_BYTES = 192 * 2**20
DEFAULT_SHARD_TEXT_BYTES = 16 * 2**20
_BLOCKS_PER_SHARD = 8
_ROW_BYTES = 32
_BUNDLE_BYTES = 8 * 2**20
_KEYS_PER_SORT = 1_500_000


class KeyedTexts(Protocol):
    """A batch of parsed texts that exposes the extracted keys."""

    keys: np.ndarray


class Shard(NamedTuple):
    """Data stored for one key range: uint64 arrays and additive totals."""

    arrays: Sequence[np.ndarray]
    totals: Sequence[int] = ()


ParseFn = Callable[[pa.Array], KeyedTexts]
ProbeFn = Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray]
FinalizeFn = Callable[[pa.RecordBatch, KeyedTexts, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class KeyTable:
    """Materialized shards, with a ``probe`` that looks up each key's value in a shard's arrays."""

    shards: DataFrame
    n_shards: int
    parse: ParseFn
    probe: ProbeFn

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        parse: ParseFn,
        summarize: Callable[[np.ndarray, np.ndarray], Shard],
        probe: ProbeFn,
    ) -> KeyTable:
        """Count the keys of every text, and ``summarize`` each shard's sorted keys and counts."""
        n_shards = total_text_bytes(docs) // _shard_text_bytes(docs) + 1
        hop = RoutingHop.first(n_shards)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _concat_into_chunks(
                parse(batch["text"]).keys for batch in split_batches(batches)
            ):
                keys, counts = np.unique(chunk, return_counts=True)
                yield hop.send(TaskContext.get().partitionId(), keys, counts - 1)

        def build_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys, counts = np.empty((2, 0), np.uint64)
            for partial_counts in _iter_key_counts(batches):
                keys, counts = _merge_key_counts(keys, counts, *partial_counts)
            shard = summarize(keys, counts)
            yield pa.record_batch(
                {
                    "shard": [key[0].as_py()],
                    "arrays": [[array.tobytes() for array in shard.arrays]],
                    "totals": pa.array([shard.totals], pa.list_(pa.int64())),
                    "n_bytes": [sum(array.nbytes for array in shard.arrays)],
                }
            )
            release_freed_memory()

        messages = _route_counts(
            docs.select("text").mapInArrow(count_partition, MESSAGE_SCHEMA), hop
        )
        schema = (
            "shard bigint, arrays array<binary>, totals array<bigint>, n_bytes bigint"
        )
        shards = materialize(
            messages.groupBy("shard").applyInArrow(build_shard, schema)
        )
        return cls(shards, n_shards, parse, probe)

    def total(self, index: int) -> int:
        """Sum ``totals[index]`` across all shards."""
        return self.shards.agg(F.sum(col("totals")[index])).first()[0] or 0

    def consult(self, docs: DataFrame, finalize: FinalizeFn, schema: str) -> DataFrame:
        """Look up the keys in ``docs`` and materialize ``finalize(batch, parsed, values)``.

        A table within the size limit is broadcast and probed map-side. Otherwise the keys are
        shuffled to their shards, with identical results. Unknown keys have the value 0.
        """
        limit = int(
            docs.sparkSession.conf.get(TABLE_LIMIT_SETTING, str(DEFAULT_TABLE_BYTES))
        )
        table_bytes = self.shards.agg(F.sum("n_bytes")).first()[0] or 0
        strategy = (
            self._consult_in_place if table_bytes <= limit else self._consult_by_shuffle
        )
        return strategy(docs, finalize, schema)

    def _consult_in_place(
        self, docs: DataFrame, finalize: FinalizeFn, schema: str
    ) -> DataFrame:
        direct_hop = RoutingHop(self.n_shards)
        parse = self.parse
        probe = self.probe
        bundles = list(broadcast_in_bundles(self.shards))
        release_freed_memory()
        block_bytes = _block_bytes(docs)

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = {
                shard: arrays for bundle in bundles for shard, arrays in bundle.value
            }
            for batch in split_batches(batches, block_bytes):
                parsed = parse(batch["text"])
                keys, inverse = np.unique(parsed.keys, return_inverse=True)
                values = np.zeros_like(keys)
                for shard, part in direct_hop.ranges(keys):
                    if shard in shards:
                        values[part] = probe(shards[shard], keys[part])
                yield finalize(batch, parsed, values[inverse])

        try:
            return materialize(docs.mapInArrow(probe_partition, schema))
        finally:
            for bundle in bundles:
                bundle.destroy()

    def _consult_by_shuffle(
        self, docs: DataFrame, finalize: FinalizeFn, schema: str
    ) -> DataFrame:
        hop = RoutingHop.first(self.n_shards)
        parse = self.parse

        def build_requests(block: pa.Table) -> pa.Table:
            keys, _ = np.unique(
                parse(block["text"].combine_chunks()).keys, return_counts=True
            )
            return pa.table(hop.send(block["block"][0].as_py(), keys))

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            (batch,) = block.drop_columns("block").combine_chunks().to_batches()
            parsed = parse(batch["text"])
            keys, inverse = np.unique(parsed.keys, return_inverse=True)
            return pa.table(
                finalize(batch, parsed, hop.receive(keys, responses)[inverse])
            )

        blocks = assign_blocks(docs, _block_bytes(docs)).groupBy("block")
        responses = self._answer(
            blocks.applyInArrow(build_requests, MESSAGE_SCHEMA), hop
        ).groupBy("block")
        return materialize(
            blocks.cogroup(responses).applyInArrow(finalize_block, schema)
        )

    def _answer(self, requests: DataFrame, hop: RoutingHop) -> DataFrame:
        """Look up the keys in each request and route the values back along the same hops."""
        if (next_hop := hop.onward) is None:
            return self._answer_at_shards(requests)

        def unpack_keys(messages: pa.Table) -> list[np.ndarray]:
            return [unpack_sorted(data) for (data,) in messages["arrays"].to_pylist()]

        def forward_requests(messages: pa.Table) -> pa.Table:
            keys, _ = np.unique(
                np.concatenate(unpack_keys(messages)), return_counts=True
            )
            return pa.table(next_hop.send(messages["relay"][0].as_py(), keys))

        def route_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            parts = unpack_keys(messages)
            keys, inverse = np.unique(np.concatenate(parts), return_inverse=True)
            values = np.split(
                next_hop.receive(keys, responses)[inverse],
                np.cumsum([*map(len, parts)]),
            )
            senders = (messages[name].to_pylist() for name in ("shard", "block"))
            return pa.table(
                to_message_batch(zip(*senders, ([pack(array)] for array in values)))
            )

        relays = hop.at_relays(requests)
        responses = self._answer(
            relays.applyInArrow(forward_requests, MESSAGE_SCHEMA), next_hop
        )
        return relays.cogroup(hop.back_at_relays(responses)).applyInArrow(
            route_responses, MESSAGE_SCHEMA
        )

    def _answer_at_shards(self, requests: DataFrame) -> DataFrame:
        probe = self.probe

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A shard's data row has a null block, so it sorts before the requests for that shard.
            current_shard, arrays = None, []
            for batch in batches:
                responses = []
                for shard, block, data in zip(*batch.to_pydict().values()):
                    if block is None:
                        current_shard = shard
                        arrays = _buffers_to_arrays(data)
                    elif shard == current_shard:
                        values = probe(arrays, unpack_sorted(data[0]))
                        responses.append((shard, block, [pack(values)]))
                yield to_message_batch(responses)

        combined = requests.unionByName(
            self.shards.select("shard", "arrays"), allowMissingColumns=True
        )
        ordered = combined.repartition("shard").sortWithinPartitions("shard", "block")
        return ordered.mapInArrow(probe_shards, MESSAGE_SCHEMA)


def stored_counts(arrays: Sequence[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Look up ``wanted`` in a shard of sorted keys and counts, returning 0 for missing keys."""
    keys, counts = arrays
    if not len(keys):
        return np.zeros_like(wanted)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return counts[indices] * (keys[indices] == wanted)


def broadcast_in_bundles(
    shards: DataFrame, size: int = _BUNDLE_BYTES
) -> Iterator[Broadcast]:
    """Broadcast ``(shard, arrays)`` lists of about ``size`` bytes, buffering one list at a time."""
    sc = shards.sparkSession.sparkContext
    bundle = []
    buffered_bytes = 0
    for row in shards.where("n_bytes > 0").toLocalIterator():
        bundle.append((row.shard, _buffers_to_arrays(row.arrays)))
        buffered_bytes += row.n_bytes
        if buffered_bytes >= size:
            yield sc.broadcast(bundle)
            bundle, buffered_bytes = [], 0
    if bundle:
        yield sc.broadcast(bundle)


def assign_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``block`` column, stable across reads, with about ``block_bytes`` per block.

    Rows are hash-partitioned. This would put all duplicates of a row in one block, so duplicates
    that exceed a block are distributed by position instead and materialized to keep the assignment
    stable.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    grouped = docs.groupBy(row_key(docs))
    stats = materialize(
        grouped.agg(F.sum(row_bytes).alias("size"), F.count("*").alias("n_rows"))
    )
    n_blocks = (stats.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1

    def with_block(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
        return df.withColumn("block", pmod(xxhash64(*hash_cols), lit(n_blocks)))

    hot_keys = materialize(
        stats.where(f"n_rows > 1 and size > {block_bytes}").select("row_key")
    )
    if hot_keys.isEmpty():
        return with_block(docs, "doc_id", "text")
    salted = materialize(
        with_block(semi_join_by_row_key(docs, hot_keys), monotonically_increasing_id())
    )
    return with_block(anti_join_by_row_key(docs, hot_keys), "doc_id", "text").union(
        salted
    )


def _shard_text_bytes(docs: DataFrame) -> int:
    return int(
        docs.sparkSession.conf.get(SHARD_TEXT_SETTING, str(DEFAULT_SHARD_TEXT_BYTES))
    )


def _block_bytes(docs: DataFrame) -> int:
    return max(1, _shard_text_bytes(docs) // _BLOCKS_PER_SHARD)


def _concat_into_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into chunks large enough to sort efficiently."""
    pending, size = [], 0
    for part in parts:
        pending.append(part)
        size += part.size
        if size >= _KEYS_PER_SORT:
            chunk = np.concatenate(pending, axis=-1)
            pending = []
            size = 0
            yield chunk
    if pending:
        yield np.concatenate(pending, axis=-1)


def _route_counts(messages: DataFrame, hop: RoutingHop) -> DataFrame:
    """Route partial counts to individual shards, aggregating them at each hop."""
    if (next_hop := hop.onward) is None:
        return messages

    def forward_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_key_counts(batches):
            yield next_hop.send(key[1].as_py(), keys, counts - 1)

    return _route_counts(
        hop.at_relays(messages).applyInArrow(forward_counts, MESSAGE_SCHEMA), next_hop
    )


def _iter_key_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted keys and summed counts per chunk of messages, which store ``count - 1``."""
    payloads = (arrays.as_py() for batch in batches for arrays in batch["arrays"])
    unpacked = (
        np.stack([unpack_sorted(keys), unpack(repeats) + 1])
        for keys, repeats in payloads
    )
    return (_sum_by_key(*chunk) for chunk in _concat_into_chunks(unpacked))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _merge_key_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sets of sorted keys and their counts. Modifies ``counts`` in place."""
    indices = np.searchsorted(keys, other_keys)
    is_new = indices == len(keys)
    is_new[~is_new] = keys[indices[~is_new]] != other_keys[~is_new]
    counts[indices[~is_new]] += other_counts[~is_new]
    insert_at = indices[is_new]
    return np.insert(keys, insert_at, other_keys[is_new]), np.insert(
        counts, insert_at, other_counts[is_new]
    )


def _buffers_to_arrays(buffers: Iterable[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(data, np.uint64) for data in buffers]
