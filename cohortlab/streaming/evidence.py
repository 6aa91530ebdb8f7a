"""Per-concept summaries of streamed examples, kept in Spark's state store.

The state holds the specific boundary S, whether the first example was positive, and the distinct
bitmasks of positions at which S excludes a negative example. Its size is bounded regardless of the
number of examples.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlab.functions.rules import ANY, RuleSpace

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = "specific array<string>, opens_positive boolean, evidence array<int>"
_UPDATE_SCHEMA = (
    f"concept_id bigint, {_STATE_SCHEMA}, first_seq bigint, last_seq bigint"
)
_UPDATE_COLUMNS = [field.split()[0] for field in _UPDATE_SCHEMA.split(", ")]
_BYTES_PER_MERGE = 4 * 2**20
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_ROWS = 1000


@contextmanager
def few_concepts_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size for :func:`accumulate_evidence` streams started in this context.

    This bounds Python memory: Spark buffers two pandas DataFrames per concept, about 20 KB in
    total, until their rows fill an Arrow batch. A stream copies the session config when it starts,
    so the original value can be restored immediately.
    """
    original_limit = spark.conf.get(_BATCH_ROWS_SETTING)
    if not 0 < int(original_limit) <= _BATCH_ROWS:
        spark.conf.set(_BATCH_ROWS_SETTING, _BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS_SETTING, original_limit)


def accumulate_evidence(labelled_df: DataFrame, space: RuleSpace) -> DataFrame:
    """Emit the updated state of each concept in a batch, with its ``seq`` range in that batch."""
    by_concept = merge_equivalent_examples(labelled_df, space).groupBy("concept_id")
    return by_concept.applyInPandasWithState(
        _update_state,
        _UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def merge_equivalent_examples(labelled_df: DataFrame, space: RuleSpace) -> DataFrame:
    """Deduplicate each concept's equivalent examples map-side, in chunks of a few megabytes.

    A value that differs from that of any positive example cannot be in S, so it is replaced with
    the ``ANY`` wildcard. A hot concept then shuffles one row per mask instead of every example.
    """
    value_columns = [f"value_{position}" for position in range(space.width)]

    def merge_batches(batches: Sequence[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        positives = table.filter(table["is_positive"])
        first_positives = positives.take(
            pc.index_in(table["concept_id"], positives["concept_id"])
        )
        for name in value_columns:
            differs = pc.not_equal(table[name], first_positives[name]).fill_null(False)
            table = table.drop_columns(name).append_column(
                name, pc.if_else(differs, ANY, table[name])
            )
        grouped = table.group_by(
            ["concept_id", "is_positive", *value_columns], use_threads=False
        )
        return grouped.aggregate([("seq", "min"), ("seq", "max")]).to_batches()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_bytes = [], 0
        for batch in batches:
            pending.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= _BYTES_PER_MERGE:
                yield from merge_batches(pending)
                pending, n_bytes = [], 0
        if pending:
            yield from merge_batches(pending)

    value_exprs = (
        f"attrs[{position}] as {name}" for position, name in enumerate(value_columns)
    )
    fields = ", ".join(f"{name} string" for name in value_columns)
    return labelled_df.selectExpr(
        "concept_id", "is_positive", "seq", *value_exprs
    ).mapInArrow(
        merge_partition,
        f"concept_id bigint, is_positive boolean, {fields}, seq_min bigint, seq_max bigint",
    )


def _update_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    specific, first_is_positive, evidence = state.getOption or (None, None, [])
    masks = set(evidence)
    pending_negatives = set()
    earliest = None
    last_seq = None
    for pdf in frames:
        for _, is_positive, *values, seq_min, seq_max in pdf.to_numpy().tolist():
            earliest = min(earliest or (seq_min, is_positive), (seq_min, is_positive))
            last_seq = seq_max if last_seq is None else max(last_seq, seq_max)
            if is_positive:
                specific = [
                    a if a == b else ANY for a, b in zip(specific or values, values)
                ]
            else:
                pending_negatives.add(tuple(values))
        # Buffer negatives until the concept's first positive, which may be in a later frame.
        if specific:
            masks.update(
                _mismatch_mask(specific, values) for values in pending_negatives
            )
            pending_negatives.clear()
    constrained_mask = (
        _mismatch_mask(specific, [None] * len(specific)) if specific else 0
    )
    first_is_positive = earliest[1] if first_is_positive is None else first_is_positive
    new_state = (
        specific,
        first_is_positive,
        sorted({mask & constrained_mask for mask in masks}),
    )
    state.update(new_state)
    yield pd.DataFrame(
        [(*key, *new_state, earliest[0], last_seq)], columns=_UPDATE_COLUMNS
    )


def _mismatch_mask(rule: Sequence[str], values: Sequence[str | None]) -> int:
    pairs = enumerate(zip(rule, values))
    return sum(
        1 << position
        for position, (expected, value) in pairs
        if expected not in (ANY, value)
    )
