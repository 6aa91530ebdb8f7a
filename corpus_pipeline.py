"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the input table directory. All stages but the last preserve the columns of ``docs``,
and empty input produces empty output. Stages that run Python lower the session's Arrow batch size
unless it is already set.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.batches import use_small_batches
from cohortlab.llm.decontamination import drop_contaminated
from cohortlab.llm.jaccard_join import drop_near_duplicates
from cohortlab.llm.language_id import (
    filter_identified_documents,
    train_language_identifier,
)
from cohortlab.llm.parity_sketch import Similarity
from cohortlab.llm.queries import read, build_training_sequences
from cohortlab.llm.secret_scan import redact_documents
from cohortlab.session import build_session
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import materialize, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one corpus language.

    The filter depends only on the full, untruncated text, so a null ``lang`` does not drop a row
    and duplicate rows get the same result. A text that is exactly half in one language is kept.
    """
    use_small_batches(spark)
    return filter_identified_documents(docs, train_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of near-duplicates.

    Documents match when the Jaccard similarity of their five-word shingles is at least 80%. Long
    texts are not truncated. Duplicate rows are reduced to one, but rows with no ID or no words are
    always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept.

    Texts are searched without truncation, and duplicate rows get the same result.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``; null texts remain null.

    Texts are scanned without truncation, and all rows are kept, including duplicates.
    """
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2048; a null or empty text yields only an EOS token.

    Long texts span as many sequences as needed, and duplicate rows are each packed.
    """
    use_small_batches(spark)
    return build_training_sequences(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write ``sequences`` under the output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True)
    args = parser.parse_args()
    spark = build_session("cohortlab corpus pipeline")
    with scratch_scope(spark):
        OutputFolder(args.output).write("sequences", run(spark, args.data))


if __name__ == "__main__":
    main()
