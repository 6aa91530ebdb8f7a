"""Queries that run each corpus operator on a full ``<table>.parquet`` table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.llm import warc
from cohortlab.llm.decontamination import find_contamination
from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.jaccard_join import JaccardJoin
from cohortlab.llm.language_id import train_language_identifier
from cohortlab.llm.language_model import LanguageModel
from cohortlab.llm.license_templates import BASE_TEMPLATES
from cohortlab.llm.licenses import LicenseIndex, preprocess_texts
from cohortlab.llm.neighbours import nearest_neighbours
from cohortlab.llm.packing import pack_documents, explode_sequence_pieces
from cohortlab.llm.parity_sketch import Similarity
from cohortlab.llm.quality import train_quality_model
from cohortlab.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from cohortlab.llm.text_statistics import text_statistics
from cohortlab.llm.token_counts import TokenCounter, count_tokens
from cohortlab.llm.tokenizing import BroadcastTokenizer
from cohortlab.sources.scratch import materialize, scratch_path
from cohortlab.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
COUNTING_VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    docs = read(spark, data_dir, "documents")
    identifier = train_language_identifier(docs.where(~held_out(5)))
    predictions = select_id_and_text(docs).select(
        "doc_id", held_out(5), identifier.predict().alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang as lang_pred", "best.score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and identify the matching item."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = explode_sequence_pieces(
        build_training_sequences(read(spark, data_dir, "documents"))
    )
    crc = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. Base matches come from the short-phrase templates."""
    docs = select_id_and_text(read(spark, data_dir, "documents"))
    preprocessed = preprocess_texts(docs)
    matches = LicenseIndex.build(preprocessed, words=col("template_words")).matches(
        col("words")
    )
    scanned = preprocessed.select(
        "doc_id", "n_words", with_pushdown_barrier(matches).alias("found")
    )
    base_matches = F.filter(
        "found", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "bigint(n_words)",
        "bigint(size(base)) as n_base",
        "bigint(array_min(base.start)) as first_word",
        "bigint(array_max(base.start)) as last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') as base_labels",
        "array_join(sort_array(array_distinct(found.label)), ',') as labels",
        "coalesce(array_max(found.score), 0) as score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% from training."""
    docs = select_id_and_text(read(spark, data_dir, "documents"))
    doc_stats = materialize(
        docs.select("doc_id", text_statistics().alias("statistics"))
    )
    labels = read(spark, data_dir, "labels").selectExpr("doc_id", "quality as label")
    model = train_quality_model(doc_stats.join(labels.where(~held_out(5)), "doc_id"))
    scored = doc_stats.select("doc_id", held_out(5), model.score().alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained with a 10% holdout."""
    docs = select_id_and_text(read(spark, data_dir, "documents"))
    model = LanguageModel.fit(docs.where(~held_out(10)))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50.

    Self-matches are excluded.
    """
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the secrets in each document. Base spans are those matching ``SECRET_PATTERNS``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint")

    docs = select_id_and_text(read(spark, data_dir, "documents"))
    scanned = docs.select(
        "doc_id", with_pushdown_barrier(SecretScanner().spans()).alias("found")
    )
    base_spans = F.filter("found", lambda span: span["rule"] < len(SECRET_PATTERNS))
    return scanned.select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% word 3-gram Jaccard similarity."""
    join = JaccardJoin.prepare(
        read(spark, data_dir, "documents"), Similarity(width=3, percent=90)
    )
    return join.components().select("doc_id", "n_shingles", "component_id", "class_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise them, and read every page back through the index."""
    raw_dir = scratch_path(spark, "monolithic")
    output_dir = scratch_path(spark, "normalised")
    warc.write_archives(read(spark, data_dir, "pages"), raw_dir)
    manifest = warc.normalise_archives(spark, raw_dir, output_dir)
    if error_row := manifest.where("error is not null").first():
        raise OSError(f"{error_row.source}: {error_row.error}")
    return warc.describe_pages(
        warc.fetch_records(warc.read_index(spark, output_dir), output_dir)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and byte-level BPE tokens in each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], COUNTING_VOCABULARY_FILE)
    return count_tokens(
        read(spark, data_dir, "documents"), TokenCounter(spark, path), TOKEN_LIMIT
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` with the word vocabulary and pack them into training sequences.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    tokenizer = BroadcastTokenizer(docs.sparkSession, path, by_word=True)
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out(n_buckets: int) -> Column:
    """Flag about one in ``n_buckets`` documents as held out, based only on a hash of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_buckets == 0).alias("held_out")
