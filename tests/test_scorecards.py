"""The four-student class and its report are reference data for parity tests and must not change.

All other students are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col
from cohortlab.functions.numbers import format_two_decimals
from cohortlab.plans.scorecards_sql import SCORE_RECORDS_UPSERT
from cohortlab.sources.small import create_small_df
from tests.support import (
    assert_rows,
    read_text,
)

# A class with one student per grade.
RECORDS = [
    ("S101", "Asha", 78, 80, 92, 8),
    ("S102", "Ravi", 65, 68, 85, 5),
    ("S103", "Meena", 88, 90, 96, 10),
    ("S104", "Kiran", 55, 58, 78, 4),
]


def make_roster(*student_ids):
    return [(seq, 1, student_id) for seq, student_id in enumerate(student_ids)]


def test_format_two_decimals_rounds_exact_binary_value(spark):
    values = [step / 1000 for step in range(-200, 3000, 5)] + [
        72.625,
        1234567.125,
        -0.001,
    ]
    df = create_small_df(spark, [(value,) for value in values], "value double")
    formatted_df = df.select("value", format_two_decimals(col("value")))
    assert_rows(formatted_df, [(value, f"{value:.2f}") for value in values])
