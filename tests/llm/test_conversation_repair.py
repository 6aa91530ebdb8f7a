"""Tests for conversation repair. All chat turns and their violations are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from cohortlab.llm.conversation_repair import repair_conversations, build_repair_report
from cohortlab.llm.turn_edits import START, EditCosts
from cohortlab.llm.viterbi import ViterbiDecoder
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df
from tests.llm import chats
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, physical_plan

COSTS = [EditCosts(), EditCosts(2, 3, 1, 1), EditCosts(1, 1, 1, 1)]
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}


def table(spark, rows):
    turns = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(
        turns.selectExpr("*", "1 as part", "2 as fault", "3 as seen", "4 as turns")
    )


def rows_from_pattern(pattern: str) -> list[tuple[str, str]]:
    endings = ("" if symbol.isupper() else "." for symbol in pattern)
    texts = (f"Line {index}{ending}" for index, ending in enumerate(endings))
    return [
        (ROLES[s.lower()], " " if s == "-" else text) for s, text in zip(pattern, texts)
    ]


def generate_skewed_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate rows with about a third in one conversation, including duplicates of one row."""
    rng = random.Random(seed)

    def generate_row() -> tuple:
        conv_id = rng.choice([7, rng.randrange(60), rng.choice([None, *range(20)])])
        role = rng.choice(
            ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
        )
        text = f"Línea\n{rng.randrange(300)}" + rng.choice(
            [".", "! \n", "?", "?", "", ".\xa0"]
        )
        return (
            conv_id,
            rng.choice([None, *range(-2, 200)]),
            role,
            rng.choice([text] * 9 + [None]),
        )

    return [generate_row() for _ in range(n_rows)] + [(7, 50, "user", "Again.")] * (
        n_rows // 20
    )


@pytest.mark.parametrize("costs", COSTS, ids=str)
def test_repair_matches_reference_on_short_and_long_patterns(costs):
    rng = random.Random(0)
    short = [
        "".join(symbols) for n in range(5) for symbols in product("suaoUS-", repeat=n)
    ]
    long = ["".join(rng.choices("suuuaaaoUA-", k=n)) for n in range(5, 150)]
    for pattern in [*short, *long, "u" * 201, "o" * 200, "s" + "a" * 200]:
        cost, edits = costs.repair(pattern)
        audit = "".join(edit for edit, _, _ in edits)
        assert (cost, audit) == chats.find_min_cost_repair(
            rows_from_pattern(pattern), costs
        )[:2], pattern


def test_decoder_emits_edits_incrementally_for_long_conversation():
    rng, costs = random.Random(1), EditCosts()
    decoder = ViterbiDecoder(START, costs.catch_up)
    unresolved_counts = []
    for symbol in "s" + "ua" * 10_000:
        decoder.step(costs.moves[rng.choice([symbol] * 8 + ["u", "-"])])
        unresolved_counts.append(decoder.n_unresolved)
    assert max(unresolved_counts) < 50


def test_tied_paths_are_retained_until_resolved():
    costs = EditCosts()
    audits = (
        "".join(edit for edit, *_ in costs.repair("o" * n)[1]) for n in (3000, 3001)
    )
    assert list(audits) == ["R" * 3000, "D" + "R" * 3000]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Is it far?"),
        ("user", "Is it far?"),
        ("user", "No."),
        ("user", " \t"),
        ("assistant", "You could also"),
    ]
    rows = [(1, 2 * turn, *row) for turn, row in enumerate(messages)]
    (repair,) = repair_conversations(table(spark, rows)).collect()
    assert (repair.part, repair.cost, repair.audit) == (None, 7, "KKDRDD")
    assert [row.fault for row in repair.turns[2:]] == [
        "duplicate",
        None,
        "blank",
        "truncated",
    ]
    assert repair.repaired == [
        (0, *messages[0]),
        (2, *messages[1]),
        (6, "assistant", "No."),
    ]


@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize(
    ("costs", "part_bytes"),
    [(COSTS[0], 2**22), (COSTS[0], 7000), (COSTS[1], 3000)],
    ids=str,
)
def test_report_matches_reference_with_and_without_splitting(spark, costs, part_bytes):
    rows = generate_skewed_rows(2, 900) + [
        (99, n, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(98, 0, "user", "y" * 300_000 + "?"), (98, 1, "assistant", "Yes.")]
    repairs = repair_conversations(table(spark, rows), costs, part_bytes)
    assert_rows(build_repair_report(repairs), chats.report(rows, costs))
    assert repairs.selectExpr("max(size(turns))").first()[0] <= part_bytes // 1024 + 1


@pytest.mark.usefixtures("tight_limits")
def test_split_conversations_do_not_require_broadcast(spark):
    rows = generate_skewed_rows(4, 300)
    repairs = repair_conversations(table(spark, rows), part_bytes=5000)
    assert_rows(build_repair_report(repairs), chats.report(rows))


def test_texts_are_shuffled_once(spark):
    repairs = repair_conversations(
        materialize(table(spark, generate_skewed_rows(3, 50)))
    )
    assert (
        len(re.findall(r"\bExchange ", physical_plan(build_repair_report(repairs))))
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert build_repair_report(repair_conversations(table(spark, []))).isEmpty()
