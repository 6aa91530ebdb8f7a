"""Property-based tests for parsing and tokenization. All log lines and texts are synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortlab.functions.log_format import ACTIVITIES, to_epoch_minute
from cohortlab.functions.text import tokenize
from cohortlab.operators import activity
from cohortlab.sources.small import create_small_df
from tests import brute_force
from tests.support import assert_rows, create_df

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

PADDING = st.text(" \t\x0b\x1f\x85\xa0 \u3000", max_size=2)
NOISE_CHAR = st.sampled_from(
    [*"|S7٣²-: _é", "\ufeff", "\u200b", "\u0301", "\x00", "", "", "", ""]
)


@st.composite
def log_lines(draw) -> str:
    """Generate a valid log line with arbitrary padding, then insert at most one noise character."""
    fields = ["S12", "Ola", draw(st.sampled_from(ACTIVITIES)), "2026-09-01", "09:15"]
    line = "|".join(draw(PADDING) + field + draw(PADDING) for field in fields)
    position = draw(st.integers(0, len(line)))
    return line[:position] + draw(NOISE_CHAR) + line[position:]


def fields_of(line: str) -> list[str] | None:
    fields = [field.strip() for field in line.split("|")]
    patterns = [
        r"S\d+",
        r"\w+",
        "|".join(ACTIVITIES),
        r"\d\d\d\d-\d\d-\d\d",
        r"\d\d:\d\d",
    ]
    return (
        fields
        if len(fields) == 5 and all(map(re.fullmatch, patterns, fields))
        else None
    )


@few_large_examples
@given(lines=st.lists(log_lines(), min_size=40, max_size=60))
def test_every_line_is_either_parsed_or_rejected(spark, lines):
    log_df = create_df(
        spark, "activity_log", [(seq, "a.log", line) for seq, line in enumerate(lines)]
    )
    events = [
        (seq, *fields) for seq, fields in enumerate(map(fields_of, lines)) if fields
    ]
    rejects = [
        (seq, line.strip()) for seq, line in enumerate(lines) if not fields_of(line)
    ]
    assert_rows(activity.parse_events(log_df), events)
    assert_rows(activity.get_rejected_lines(log_df).select("seq", "line"), rejects)


def test_to_epoch_minute_uses_proleptic_gregorian_calendar(spark):
    def epoch_minute(*parts: int) -> int | None:
        try:
            return (datetime(*parts) - datetime(1970, 1, 1)) // timedelta(minutes=1)
        except ValueError:
            return None

    expected = [
        (
            f"{year:04}-{month:02}-{day:02}",
            f"{hh:02}:{mm:02}",
            epoch_minute(year, month, day, hh, mm),
        )
        for year in (0, 1, 1500, 1582, 1900, 2000, 2026, 9999)
        for month in range(14)
        for day in (0, 1, 10, 29, 30, 31, 32)
        for hh, mm in ((0, 0), (23, 59), (24, 0), (2, 60))
    ]
    df = create_small_df(
        spark, [row[:2] for row in expected], "day string, clock string"
    )
    assert_rows(
        df.withColumn("minute", to_epoch_minute(col("day"), col("clock"))), expected
    )


def test_tokenize_matches_python_for_code_points_assigned_in_jvm(spark):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    df = create_small_df(
        spark, [(f"ab{character}cd",) for character in characters], "text string"
    )
    assigned_df = df.where(~col("text").rlike(r"\p{Cn}"))
    for text, tokens in assigned_df.withColumn("tokens", tokenize()).collect():
        assert tokens == brute_force.tokens(text)
