"""Repair the structure of chat transcripts with a minimum-cost sequence of edits.

Texts are shuffled once, and the decoder receives only one character per row. A conversation too
large for one task is split into parts. Each part reports its minimum state transition costs, a pass
over those small summaries selects the best path, and the parts are then edited in parallel. The
result is the same as without splitting.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortlab.llm.turn_edits import DELETE, START, DISCARD_SYMBOL, EditCosts
from cohortlab.operators.joins import lookup_join
from cohortlab.operators.ordering import OrderedGroups
from cohortlab.sources.scratch import materialize

PART_BYTES = 4 * 2**20
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}

_WHITE_SPACE = " \t\n\v\f\r"
_ROW_BYTES_EXPR = "octet_length(text) + 1024L"
_SORT_COLUMNS = ["turn", "role", "sort_key", "text_hash"]
_TURN_PATTERN_EXPR = "array_join(turns.symbol, '')"
_REPAIR_SCHEMA = (
    "struct<cost: bigint, edits: array<struct<edit: string, row: int, role: string>>>"
)
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint>>"
_REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
    "illegal bigint, cost bigint, audit string, repaired_sha256 string"
)
_ROWS_PER_BATCH = 4096


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Make every conversation in ``(conv_id, turn, role, text)`` well-formed; see ``turn_edits``.

    Returns ``(conv_id, part, turns, cost, audit, repaired)``: one row per conversation with a null
    ``part`` or, above ``part_bytes``, one row per part with increasing part numbers. ``turns`` holds
    the sorted input rows, ``audit`` the initial of each edit (Keep, Rerole, Delete, Insert), and
    ``repaired`` the resulting ``(turn, role, text)`` rows. An inserted turn has a null turn number
    and empty text.

    Each entry in ``turns`` records its first ``fault``, if any: ``blank`` (only ASCII whitespace),
    ``duplicate`` (role and text seen earlier) or ``truncated`` (not ending in ``.``, ``!`` or
    ``?``). Blank and duplicate rows, including all exact copies of a row, are always deleted.

    Rows are sorted by ``turn``, nulls first, with ties broken by role and then text (alphabetically
    on the first 256 characters, then by hash). A null role or text is treated as empty, and rows
    with a null id form one conversation. Texts are never split or truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = turns.selectExpr(
        "bigint(conv_id)",
        "bigint(turn)",
        "coalesce(string(role), '') as role",
        "coalesce(string(text), '') as text",
        "struct(bigint(conv_id) as id) as conversation",
    )
    sizes = rows.groupBy("conversation").agg(expr(f"sum({_ROW_BYTES_EXPR}) as size"))
    oversized = materialize(sizes.where(col("size") > part_bytes).drop("size"))
    if oversized.isEmpty():
        return _repair_unsplit(rows, costs)
    unsplit_rows, oversized_rows = (
        lookup_join(rows, oversized, ["conversation"], how, ["turn"])
        for how in ("left_anti", "left_semi")
    )
    parts = _split_into_parts(oversized_rows, part_bytes)
    return _repair_unsplit(unsplit_rows, costs).union(_repair_parts(parts, costs))


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Report the faults, edits and checksum of each conversation from ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts
    invalid role transitions between adjacent turns. ``repaired_sha256`` is the hash of the repaired
    ``role:text`` lines. It must be computed sequentially, so parts are streamed through it in
    order.
    """
    lines_expr = "transform(repaired, row -> row.role || ':' || row.text)"
    projected = repairs.selectExpr(
        "conv_id",
        "part",
        "turns.turn as numbers",
        "turns.role as roles",
        "turns.fault as faults",
        "cost",
        "audit",
        f"binary(array_join({lines_expr}, chr(10))) as lines",
    )
    sorted_parts = _partition_and_sort(projected.where("part is not null"))
    unsplit_report = _aggregate_by_conversation(
        projected.where("part is null"), _summarize, _REPORT_SCHEMA
    )
    return unsplit_report.union(
        _aggregate_by_conversation(sorted_parts, _summarize, _REPORT_SCHEMA)
    )


def _repair_unsplit(df: DataFrame, costs: EditCosts) -> DataFrame:
    conversations = _collect_turns(
        _with_sort_keys(df).withColumn("seen", lit(False)), "conv_id"
    )
    boundary_exprs = ("bigint(null) as part", f"{START} as entry", "int(null) as exit")
    return _apply_edits(conversations.selectExpr("*", *boundary_exprs), costs)


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def find_best_path(rows: Iterable[dict]) -> Iterator[tuple]:
        return costs.route(
            (row["part"], map(dict.values, row["crossings"])) for row in rows
        )

    transitions = _make_memoized_udf(costs.crossings, _TRANSITIONS_SCHEMA)(
        expr(_TURN_PATTERN_EXPR)
    ).alias("crossings")
    part_costs = _partition_and_sort(parts.select("conv_id", "part", transitions))
    paths = _aggregate_by_conversation(
        part_costs, find_best_path, "conv_id bigint, part bigint, entry int, exit int"
    )
    join_key = struct("conv_id", "part").alias("place")
    states = materialize(paths.select(join_key, "entry", "exit"))
    return _apply_edits(
        lookup_join(parts.select("*", join_key), states, ["place"], "inner", ["part"]),
        costs,
    )


def _split_into_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Return materialized ``(conv_id, part, turns)``, flagging duplicates within and across parts."""
    numbered = materialize(
        _with_sort_keys(df).withColumn("row_no", monotonically_increasing_id())
    )
    ordered = OrderedGroups(numbered, ["conv_id"], [*_SORT_COLUMNS, "row_no"])
    row_bytes = expr(_ROW_BYTES_EXPR)
    part = floor((ordered.running_total(row_bytes) - row_bytes) / part_bytes)
    dedup_key = struct("conv_id", "role", sha2("text", 256).alias("digest"))
    part_rows = materialize(
        ordered.rows.withColumns({"part": part, "utterance": dedup_key})
    )
    part_ranges = part_rows.groupBy("utterance").agg(
        F.min("part").alias("since"), F.max("part").alias("until")
    )
    cross_part_duplicates = materialize(part_ranges.where("since < until"))
    joined = lookup_join(
        part_rows, cross_part_duplicates, ["utterance"], "left", ["row_no"]
    )
    is_duplicate = expr("coalesce(part > since, false)")
    return materialize(
        _collect_turns(joined.withColumn("seen", is_duplicate), "conv_id", "part")
    )


def _with_sort_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "left(text, 256) as sort_key", "xxhash64(text) as text_hash"
    )


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's rows and faults into sorted ``turns``. Group size must be bounded."""
    is_duplicate = (
        row_number().over(Window.partitionBy(*keys, "role", "text").orderBy("turn")) > 1
    )
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    role_initial = expr("if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o')")
    symbol = (
        when(isnull("fault"), role_initial)
        .when(col("fault") == TRUNCATED, upper(role_initial))
        .otherwise(DISCARD_SYMBOL)
    )
    row = struct("turn", "role", "text", "fault", symbol.alias("symbol")).alias("row")
    return (
        df.repartition(*keys)
        .withColumn("seen", col("seen") | is_duplicate)
        .withColumn("fault", fault)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(*_SORT_COLUMNS, "seen", row)))["row"].alias(
                "turns"
            )
        )
    )


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    repair = _make_memoized_udf(costs.repair, _REPAIR_SCHEMA)(
        expr(_TURN_PATTERN_EXPR), "entry", "exit"
    )
    repaired_turn_expr = """struct(
        get(turns, step.row).turn as turn,
        coalesce(step.role, get(turns, step.row).role) as role,
        coalesce(get(turns, step.row).text, '') as text)"""
    non_deletes_expr = f"filter(repair.edits, step -> step.edit != '{DELETE}')"
    return parts.withColumn("repair", repair).selectExpr(
        "conv_id",
        "part",
        "turns",
        "repair.cost",
        "array_join(repair.edits.edit, '') as audit",
        f"transform({non_deletes_expr}, step -> {repaired_turn_expr}) as repaired",
    )


def _make_memoized_udf(decode: Callable, result_type: str) -> Callable:
    """Wrap ``decode`` in an Arrow UDF that evaluates each distinct input once per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def decode_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(decode), *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(decode_batch, result_type)


def _partition_and_sort(parts: DataFrame) -> DataFrame:
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def _aggregate_by_conversation(
    parts: DataFrame, agg_func: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream consecutive parts with the same id through ``agg_func``, prepending the id to results."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        groups = groupby(rows, itemgetter("conv_id"))
        aggregated = (
            (conv_id, *result)
            for conv_id, group in groups
            for result in agg_func(group)
        )
        while results := list(islice(aggregated, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return parts.mapInArrow(aggregate_partition, schema)


def _summarize(parts: Iterable[dict]) -> Iterator[tuple]:
    fault_counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    gaps = invalid_transitions = cost = 0
    prev_turn = prev_initial = None
    for part in parts:
        for turn, role in zip(part["numbers"], part["roles"]):
            gaps += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            invalid_transitions += (
                prev_initial is not None
                and prev_initial + role[:1] not in VALID_ROLE_TRANSITIONS
            )
            prev_turn, prev_initial = turn, role[:1]
        fault_counts.update(part["faults"])
        audits.append(part["audit"])
        cost += part["cost"]
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    counts = (fault_counts[fault] for fault in FAULTS)
    yield min(gaps, 2**63 - 1), *counts, invalid_transitions, cost, "".join(
        audits
    ), digest.hexdigest()
