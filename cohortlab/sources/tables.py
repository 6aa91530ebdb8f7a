"""Schemas and readers for the input tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cohortlab.sources.files import file_size

_RECORD_SCHEMA = (
    "student_id string, student_name string, assignment_mark bigint, test_mark bigint, "
    "attendance bigint, study_hours bigint"
)

SCHEMAS = {
    "activity_log": "seq bigint, log_file string, line string",
    "roster": "seq bigint, class_id bigint, student_id string",
    "score_records": _RECORD_SCHEMA,
    "score_changes": f"change_id bigint, changed_at timestamp_ntz, {_RECORD_SCHEMA}, withdrawn boolean",
    "exam_marks": "sheet_id bigint, student_id string, marks array<double>",
    "messages": "message_id bigint, text string, label string",
    "reviews": "review_id bigint, text string, label string",
    "documents": "doc_id bigint, text string, lang string",
    "model_weights": "term string, weight double",
    "transformer_model": (
        "model_name string, model_onnx binary, tokenizer_json string, config_json string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
    "buyers": (
        "buyer_id bigint, age string, income string, student string, credit_rating string, "
        "buys_computer string"
    ),
    "concept_examples": "seq bigint, concept_id bigint, attrs array<string>, label string",
    "attribute_domains": "attr_pos int, attr_value string",
    "hypotheses": "hypothesis_id bigint, concept_id bigint, attrs array<string>",
}

FILES_PER_BATCH = 1000

# Unique ID columns of the compute-heavy tables, which cost far more to process than to read.
_REPARTITION_KEYS = {
    "activity_log": "seq",
    "messages": "message_id",
    "reviews": "review_id",
    "documents": "doc_id",
    "hypotheses": "hypothesis_id",
}
_MIN_REPARTITION_BYTES = 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at ``path`` with the schema of table ``name``.

    A compute-heavy table over 1 MiB is repartitioned across all cores if its partitions would use
    at most half of them. Large inputs already have enough partitions and skip this shuffle.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if name not in _REPARTITION_KEYS or 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    n_bytes = sum(file_size(spark, unquote(uri)) for uri in df.inputFiles())
    return (
        df.repartition(n_cores, _REPARTITION_KEYS[name])
        if n_bytes > _MIN_REPARTITION_BYTES
        else df
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, oldest first, with the schema of table ``name``."""
    return file_stream(spark, files_per_batch).schema(SCHEMAS[name]).parquet(input_dir)


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its age.

    By default Spark silently skips a file that is a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
