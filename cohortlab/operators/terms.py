"""Vocabularies and document-term matrices in long format.

Tables are keyed by the term itself, so the vocabulary stays distributed and has no size limit.
Input DataFrames must have a ``text`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, explode_outer, inline_outer

from cohortlab.functions.text import bag_of_words, tokenize
from cohortlab.operators.joins import frequency_lookup_join
from cohortlab.operators.ordering import with_row_number
from cohortlab.sources.scratch import materialize


def explode_tokens(texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per token, with ``keep_columns`` and ``term``.

    A text with no tokens produces a single row with a null ``term``.
    """
    return texts.select(*keep_columns, explode_outer(tokenize()).alias("term"))


def explode_term_counts(texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per text and term, with ``keep_columns``, ``term`` and its count ``n``.

    A text with no tokens produces a single row with null ``term`` and ``n``.
    """
    return texts.withColumn("bag", bag_of_words()).select(
        *keep_columns, inline_outer("bag")
    )


def vocabulary(texts: DataFrame) -> DataFrame:
    """Return the distinct terms and their frequencies, indexed from 0 in code point order."""
    frequencies = (
        explode_term_counts(texts)
        .where("term is not null")
        .groupBy("term")
        .agg(F.sum("n").alias("n_occurrences"), count("*").alias("n_texts"))
    )
    indexed_terms = with_row_number(frequencies, "term_index", [], ["term"], first=0)
    return indexed_terms.select("term", "term_index", "n_occurrences", "n_texts")


def build_document_term_matrix(
    texts: DataFrame, id_column: str, training_texts: DataFrame
) -> DataFrame:
    """Return the non-zero document-term counts, limited to the ``training_texts`` vocabulary."""
    tokens = training_texts.select(explode(tokenize()).alias("term"))
    training_vocab = materialize(
        tokens.groupBy("term").agg(count("*").alias("frequency"))
    )
    term_counts = explode_term_counts(texts, id_column)
    entries = frequency_lookup_join(
        term_counts, training_vocab, ["term"], "left_semi", [id_column]
    )
    return entries.select(id_column, "term", col("n").alias("n_occurrences"))
