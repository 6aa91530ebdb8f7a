"""Tokenization, term counts and label mapping for the text models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cohortlab.functions.barrier import bind_once

# A token is a maximal run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column | str = "text") -> Column:
    """Split text into lowercase tokens, keeping order and duplicates. Null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def bag_of_words(text: Column | str = "text") -> Column:
    """Return the distinct tokens and their counts as ``array<struct<term, n>>``.

    Run-length encoding the sorted tokens within each row avoids shuffling every token.
    """

    def count_runs(tokens: Column) -> Column:
        def is_run_end(i: Column) -> Column:
            return ~get(tokens, i - 1).eqNullSafe(get(tokens, i))

        def encode_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: struct(
                    element_at(tokens, end).alias("term"),
                    (end - coalesce(get(run_ends, i - 1), lit(0)))
                    .cast("bigint")
                    .alias("n"),
                ),
            )

        return bind_once(
            F.filter(sequence(lit(1), size(tokens)), is_run_end), encode_runs
        )

    return bind_once(sort_array(tokenize(text)), count_runs)


def binary_label(label_col: str = "label", positive_label: str = "Positive") -> Column:
    """Encode an exact match of ``positive_label`` as 1 and other labels as 0, preserving nulls."""
    return (col(label_col) == positive_label).cast("int")


def relabel(
    label: Column, match: str | int, matched_label: str, default_label: str
) -> Column:
    """Map ``match`` to ``matched_label`` and all others to ``default_label``, preserving nulls."""
    return when(label == match, matched_label).when(label.isNotNull(), default_label)
