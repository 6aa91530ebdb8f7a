"""Count the tokens in full texts with a tokenizer that is compiled into transducers.

The corpus is read once, and most texts are counted without a shuffle. Texts long enough to cause
stragglers are split into parts and counted across many tasks, with the same result.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from cohortlab.llm.batches import per_text
from cohortlab.llm.compiled_tokenizer import CompiledTokenizer, Vocabulary
from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.token_parts import count_tokens_in_parts
from cohortlab.sources.scratch import materialize

PART_CHARS = 4 * 2**20


class TokenCounter:
    """Counts tokens as ``tokenizers`` does with the file at ``path``, read only on the driver.

    No BOS/EOS tokens are added, nothing is truncated, and each special token counts as one.
    """

    def __init__(self, spark: SparkSession, path: str):
        vocabulary = Vocabulary.parse(Path(path).read_text("utf-8"))
        self._shared = spark.sparkContext.broadcast({"vocabulary": tuple(vocabulary)})

    def count(self, text: Column | str = "text") -> Column:
        """Return the token count of the full text, or 0 if it is null or empty."""
        return per_text(
            lambda texts: pa.array(self.compiled().count(texts)), "bigint", text
        )

    def compiled(self) -> CompiledTokenizer:
        """Return the current worker's tokenizer, compiling it on first use."""
        # Workers reuse broadcast values across tasks, so cache the compiled tokenizer there.
        cache = self._shared.value
        if "compiled" not in cache:
            cache["compiled"] = CompiledTokenizer(Vocabulary(*cache["vocabulary"]))
        return cache["compiled"]


def count_tokens(
    docs: DataFrame, counter: TokenCounter, limit: int, part_chars: int = PART_CHARS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` per row, treating null text as empty.

    Texts over ``part_chars`` bytes are distributed across tasks in parts of that many characters.
    ``limit`` is inclusive. Ids are passed through, even if null or duplicated. Other columns are
    ignored, and empty input gives empty output. Invalid UTF-8 bytes are tokenized as U+FFFD.
    """
    n_bytes = expr("bigint(coalesce(octet_length(text), 0))")
    staged_df = materialize(
        select_id_and_text(docs).select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            counter.count(when(n_bytes <= part_chars, col("text"))).alias("n_tokens"),
            when(n_bytes > part_chars, monotonically_increasing_id()).alias("text_no"),
            when(n_bytes > part_chars, col("text")).alias("text"),
        )
    )
    counts_df = staged_df.where("text_no is null").select(
        "doc_id", "n_bytes", "n_tokens"
    )
    oversized_df = staged_df.where("text_no is not null").drop("n_tokens")
    if not oversized_df.isEmpty():
        totals_df = count_tokens_in_parts(oversized_df, counter.compiled, part_chars)
        counts_df = counts_df.union(
            oversized_df.join(totals_df, "text_no").select(counts_df.columns)
        )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
