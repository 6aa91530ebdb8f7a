"""Count the tokens in texts that are too long for a single task.

Each text is split into fixed-size parts, possibly mid-token, which are distributed across tasks.
Each part yields a map from its possible entry states to an exit state and a token count. Only those
maps are regrouped by text, and a prefix scan composes them into the total count.
"""

from __future__ import annotations

import marshal
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortlab.llm.compiled_tokenizer import CompiledTokenizer
from cohortlab.llm.documents import with_join_hint
from cohortlab.llm.transducer import prefix_scan
from cohortlab.operators.joins import get_shuffle_partitions
from cohortlab.sources.scratch import materialize

_PARTS_SCHEMA = (
    "text_no bigint, part bigint, entries array<binary>, n_parts bigint, chars binary"
)
_RUN_KEY_COLUMNS = ["text_no", "part", "entry"]
_LEAD_IN_CHARS = 256
_IDLE_LEAD_INS = 8
# This ``marshal`` version writes no back references, so equal states serialize to identical bytes.
_PLAIN_FORMAT = 2

TokenizerFactory = Callable[[], CompiledTokenizer]


def count_tokens_in_parts(
    texts: DataFrame, get_tokenizer: TokenizerFactory, part_chars: int
) -> DataFrame:
    """Return ``(text_no, n_tokens)`` for each text. ``text_no`` must be unique.

    ``get_tokenizer`` is called inside tasks. A text is at most 2 GiB, which bounds the number of
    state maps composed in one group.
    """
    maps = _build_state_maps(
        materialize(_split_texts(texts, get_tokenizer, part_chars)), get_tokenizer
    )
    return maps.groupBy("text_no").applyInArrow(
        _compose_state_maps, "text_no bigint, n_tokens bigint"
    )


def _split_texts(
    texts: DataFrame, get_tokenizer: TokenizerFactory, part_chars: int
) -> DataFrame:
    def split_text(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = get_tokenizer()
        stream = tokenizer.as_stream(row["text"])
        starts = range(0, len(stream) - 1, part_chars)
        for part, start in enumerate(starts):
            chars = stream[start : start + part_chars + 1]
            yield pa.record_batch(
                {
                    "text_no": row["text_no"],
                    "part": [part],
                    "entries": [_guess_entry_states(tokenizer, stream, start)],
                    "n_parts": [len(starts)],
                    "chars": [chars.encode(errors="surrogateescape")],
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from split_text(batch.slice(row_index, 1))

    return texts.select("text_no", "text").mapInArrow(process_partition, _PARTS_SCHEMA)


def _guess_entry_states(
    tokenizer: CompiledTokenizer, stream: str, start: int
) -> list[bytes]:
    """Predict the entry states at ``start`` (nearly always one) from the preceding characters.

    In periodic text the state depends on the starting offset, so the lead-in is extended until it
    stops producing new states.
    """
    states = set()
    lead_in_start = start - _LEAD_IN_CHARS
    n_unchanged = 0
    while n_unchanged < _IDLE_LEAD_INS:
        lead_in = stream[0] + stream[max(1, lead_in_start) : start + 1]
        state = marshal.dumps(
            tokenizer.run(lead_in, tokenizer.start).exit, _PLAIN_FORMAT
        )
        lead_in_start = lead_in_start - 1
        n_unchanged = n_unchanged + 1 if state in states else 0
        states.add(state)
    return sorted(states)


def _build_state_maps(
    parts_df: DataFrame, get_tokenizer: TokenizerFactory
) -> DataFrame:
    """Run each part from its predicted states, then from the previous part's other exit states.

    A state missing from one part may also be missing from later parts, so each additional pass
    tries it on four times as many parts.
    """

    def run_batch(chars: pa.Array, entry_states: pa.Array) -> pa.Array:
        streams = (data.as_py().decode(errors="surrogateescape") for data in chars)
        runs = map(
            get_tokenizer().run, streams, map(marshal.loads, entry_states.to_pylist())
        )
        return pa.array(
            {"exit": marshal.dumps(run.exit, _PLAIN_FORMAT), "n_tokens": run.total}
            for run in runs
        )

    outcome = arrow_udf(run_batch, "struct<exit: binary, n_tokens: bigint>")(
        "chars", "entry"
    )
    pending_df = parts_df.selectExpr("text_no", "part", "explode(entries) as entry")
    pass_dfs = []
    while not pass_dfs or not pending_df.isEmpty():
        joined_df = parts_df.drop("entry").join(
            with_join_hint(pending_df), ["text_no", "part"]
        )
        repartitioned_df = joined_df.repartition(
            get_shuffle_partitions(parts_df.sparkSession), *_RUN_KEY_COLUMNS
        )
        pass_dfs.append(
            materialize(
                repartitioned_df.select(
                    *_RUN_KEY_COLUMNS, "n_parts", outcome.alias("outcome")
                )
            )
        )
        maps = reduce(DataFrame.union, pass_dfs).select(
            *_RUN_KEY_COLUMNS, "n_parts", "outcome.*"
        )
        successors_df = maps.selectExpr(
            "text_no", "part + 1 as part", "exit as entry", "n_parts"
        )
        missing_df = successors_df.where("part < n_parts").join(
            maps, _RUN_KEY_COLUMNS, "left_anti"
        )
        last_part_sql = (
            f"bigint(least(part + pow(4, {len(pass_dfs) - 1}), n_parts)) - 1"
        )
        candidates_df = missing_df.selectExpr(
            "text_no", f"explode(sequence(part, {last_part_sql})) as part", "entry"
        )
        pending_df = materialize(candidates_df.subtract(maps.select(_RUN_KEY_COLUMNS)))
    return maps


def _compose_state_maps(maps: pa.Table) -> pa.Table:
    runs = maps.sort_by("part").to_pylist()
    index_by_key = {
        (run["part"], run["entry"]): index for index, run in enumerate(runs)
    }
    successors = np.array(
        [index_by_key.get((run["part"] + 1, run["exit"]), 0) for run in runs]
    )
    counts = np.array([run["n_tokens"] for run in runs])
    run_indices, prefix_sums = prefix_scan(successors, counts, runs[0]["n_parts"])
    return pa.table(
        {
            "text_no": maps["text_no"][:1],
            "n_tokens": [prefix_sums[-1] + counts[run_indices[-1]]],
        }
    )
