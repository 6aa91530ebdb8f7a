"""Parsing for the log format ``<student id> | <name> | <activity> | <date> | <time>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_replace,
    substring,
    substring_index,
    unix_date,
    when,
)

LOGIN, LOGOUT, SUBMISSION = ACTIVITIES = ("LOGIN", "LOGOUT", "SUBMIT_ASSIGNMENT")

# Regex for each field, in line order. Dates and times are checked for format only.
FIELD_PATTERNS = {
    "student_id": r"S\p{Nd}+",
    "student_name": r"[\p{L}\p{N}_]+",
    "activity": "|".join(ACTIVITIES),
    "log_date": r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}",
    "log_time": r"\p{Nd}{2}:\p{Nd}{2}",
}
REJECT_PREFIX = "Incorrect format: "

# Unicode White_Space and U+001C to U+001F, as a regex and as a string of characters.
_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_LENIENT_LINE_PATTERN = r"\A{}\z".format(
    r"\|".join(
        f"{_PADDING}({pattern}){_PADDING}" for pattern in FIELD_PATTERNS.values()
    )
)
# Fast path: nearly every line is already canonical, and this stricter regex is twice as fast.
_CANONICAL_LINE_PATTERN = rf"\AS\d+ \| \p{{L}}+ \| (?:{FIELD_PATTERNS['activity']}) \| \d{{4}}-\d\d-\d\d \| \d\d:\d\d\z"


def normalize_log_line(line: Column) -> Column:
    """Normalize a line to exactly one space around each separator, or return null if malformed."""
    normalized = regexp_replace(line, _LENIENT_LINE_PATTERN, "$1 | $2 | $3 | $4 | $5")
    return when(line.rlike(_CANONICAL_LINE_PATTERN), line).when(
        line.rlike(_LENIENT_LINE_PATTERN), normalized
    )


def extract_entry_fields(entry: Column) -> list[Column]:
    """Extract the five fields of a canonical entry separately, so unused ones can be pruned."""

    def token_at(index: int) -> Column:
        segment = substring_index(entry, " ", index)
        return (
            segment
            if abs(index) == 1
            else substring_index(segment, " ", -1 if index > 0 else 1)
        )

    return [
        token_at(index).alias(name)
        for name, index in zip(FIELD_PATTERNS, (1, 3, -5, -3, -1))
    ]


def strip_whitespace(line: Column) -> Column:
    """Trim leading and trailing whitespace, treating null as an empty string."""
    return btrim(coalesce(line, lit("")), lit(_WHITE_SPACE))


def to_epoch_minute(log_date: Column, log_time: Column) -> Column:
    """Return wall-clock minutes since 1970, or null if the date or time is invalid or non-ASCII."""
    epoch_day = unix_date(log_date.try_cast("date")).cast("bigint")
    hour = substring(log_time, 1, 2).try_cast("int")
    minute = substring(log_time, 4, 2).try_cast("int")
    is_valid = (log_date >= "0001") & (hour < 24) & (minute < 60)
    return when(is_valid, (epoch_day * 24 + hour) * 60 + minute)
