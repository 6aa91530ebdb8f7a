"""Helpers for joining results back to a table with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from cohortlab.operators.joins import fits_broadcast


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with the operators' columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def row_key(docs: DataFrame) -> Column:
    """Build a join key shared only by duplicate rows, even when ids are repeated or null."""
    doc_id = docs["doc_id"].cast("bigint")
    text = docs["text"].cast("string")
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash")).alias(
        "row_key"
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to partition their work."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a materialized table for a join on unique keys: broadcast if small, else sort-merge."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def anti_join_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``row_key`` is not in the materialized ``keys_df``."""
    keys = with_join_hint(keys_df.select("row_key"))
    return docs.join(keys, row_key(docs) == keys["row_key"], "left_anti")


def semi_join_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``row_key`` is in the materialized ``keys_df``."""
    keys = with_join_hint(keys_df.select("row_key"))
    return docs.join(keys, row_key(docs) == keys["row_key"], "left_semi")


def deduplicate_by_row_key(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row per ``row_key`` in the materialized ``duplicate_keys``, plus all other rows."""
    if duplicate_keys.isEmpty():
        return docs
    deduplicated = semi_join_by_row_key(docs, duplicate_keys).dropDuplicates(
        ["doc_id", "text"]
    )
    return anti_join_by_row_key(docs, duplicate_keys).union(deduplicated)
