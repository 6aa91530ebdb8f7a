"""Route sorted keys to a table's shards with a bounded number of messages per sender.

When there are many shards, a sender addresses shard ranges. A relay then merges several senders'
messages for one range and forwards them to narrower ranges. This keeps messages large regardless of
the table's size.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from cohortlab.llm.key_codec import pack, pack_sorted, unpack

# ``shard`` is the destination range id (a single shard on the last hop); ``block`` is the sender.
MESSAGE_SCHEMA = "shard bigint, block bigint, arrays array<binary>"
MAX_FAN_OUT = 256


class RoutingHop(NamedTuple):
    """One routing step toward ``n_shards`` shards, addressing ranges of ``width`` shards."""

    n_shards: int
    width: int = 1
    fan_out: int = 1

    @classmethod
    def first(cls, n_shards: int) -> RoutingHop:
        """Return the first hop of the shortest route with uniform fan-out up to ``MAX_FAN_OUT``."""
        n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_shards)
        fan_out = next(n for n in count(1) if n**n_hops >= n_shards)
        return cls(n_shards, fan_out ** (n_hops - 1), fan_out)

    @property
    def onward(self) -> RoutingHop | None:
        """The next hop, or ``None`` if this hop addresses individual shards."""
        return (
            self._replace(width=self.width // self.fan_out) if self.width > 1 else None
        )

    def ranges(self, keys: np.ndarray) -> list[tuple[int, slice]]:
        """Partition sorted keys by shard range and return ``(range_id, slice)`` pairs."""
        shards = (keys >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        range_ids = shards.view(np.int64) // self.width
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist()
        return list(
            zip(
                range_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)])
            )
        )

    def send(
        self, block: int, keys: np.ndarray, *payloads: np.ndarray
    ) -> pa.RecordBatch:
        """Build one message per range with its slice of the sorted ``keys`` and of each payload."""
        return to_message_batch(
            (
                range_id,
                block,
                [pack_sorted(keys[part]), *(pack(array[part]) for array in payloads)],
            )
            for range_id, part in self.ranges(keys)
        )

    def receive(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the response value for each requested key, or 0 if there was no response."""
        values = np.zeros_like(keys)
        slices = dict(self.ranges(keys))
        for range_id, (data,) in zip(
            responses["shard"].to_pylist(), responses["arrays"].to_pylist()
        ):
            values[slices[range_id]] = unpack(data)
        return values

    def at_relays(self, messages: DataFrame) -> GroupedData:
        """Group this hop's messages by range and ``relay``, giving about one block per group."""
        relay = expr(f"block div {self.fan_out}")
        return messages.withColumn("relay", relay).groupBy("shard", "relay")

    def back_at_relays(self, responses: DataFrame) -> GroupedData:
        """Group the responses to forwarded messages to match the groups of ``at_relays``."""
        parent_range = expr(f"shard div {self.fan_out}")
        return responses.withColumn("wider", parent_range).groupBy("wider", "block")


def to_message_batch(rows: Iterable[tuple[int, int, list[bytes]]]) -> pa.RecordBatch:
    fields = {"shard": pa.int64(), "block": pa.int64(), "arrays": pa.list_(pa.binary())}
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(fields)))
