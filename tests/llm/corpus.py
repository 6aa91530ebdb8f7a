"""Helpers for building small test corpora. All words, languages and edge cases are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.sources.small import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
SYLLABLES = {
    "north": "sk vik hol strom fj ord bj orn ulf gar",
    "south": "la mi no ca re ti bel za ño pa",
    "east": "ка ми ро ну ст ве да ли шо зу",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "12 345",
    "x",
    "\ufeff\x00 İ ǅ \u212a 🙂 𝒜𝒜",
    "y" * 300_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id score size row_key block words match root class_id digest file permutation count"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int, lang: str = "south") -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, adding the conflicting columns."""
    full_rows = [
        (doc_id, text, (*lang, None)[0], text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return with_conflicting_columns(create_small_df(spark, full_rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("extra"))
    ).repartition(3)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
