"""Readers for plain-text log files that preserve line order."""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    startswith,
    when,
    xxhash64,
)

from cohortlab.operators.joins import lookup_join, get_shuffle_partitions
from cohortlab.sources.files import filter_by_content_prefix, qualify_path
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import typed_literal, create_small_df
from cohortlab.sources.tables import file_stream

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHOLE_FILE_BYTES = 16 * 2**20
MAX_FILES_PER_DELIVERY = 10_000

# ``seq`` encodes the file number, the split's byte offset and the row index within its partition.
_SEQ_SQL = "(file_no * 1000000000000000BD + split_start) * 10000000000BD + row_no"
_ROW_IN_PARTITION_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"
_FILE_NUMBER_SQL = f"spark_partition_id() * 100000000L + {_ROW_IN_PARTITION_SQL}"
_NAME_BUCKET_SQL = "pmod(xxhash64(_metadata.file_name), 4096)"
_FILE_KEY = ("key_high", "key_low")
# Extensions of the files that Spark decompresses on read.
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst|deflate|lz4|snappy)$"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")

FileNumberingFn = Callable[[DataFrame], DataFrame]


def read_log_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> DataFrame:
    """Read a UTF-8 file, or a directory of them, as ``(seq, log_file, line)``.

    ``seq`` is unique and increases by file path, then by line position. It is derived from the
    scan, so files are read in parallel splits without sorting their lines. With ``recursive``,
    files in subdirectories at any depth are included.

    Spark strips a leading byte order mark (BOM, U+FEFF) from each file. A BOM makes a line
    malformed, and that should not depend on where the log was rotated, so it is restored on read.
    """
    return _read_lines(spark, [path], recursive, _with_file_number)


def stream_new_files(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each new file found recursively under ``inbox``, oldest first.

    File contents are not read, and empty files are skipped. Late-arriving files are always picked
    up, but each file is processed only once, so it must be complete when it appears.
    """
    if not 1 <= files_per_batch <= MAX_FILES_PER_DELIVERY:
        raise ValueError(f"a batch must have 1 to {MAX_FILES_PER_DELIVERY:,} files")
    reader = file_stream(spark, files_per_batch).option("recursiveFileLookup", True)
    return reader.load(inbox, "binaryFile", _LISTING_SCHEMA).select("path")


def read_delivery(
    spark: SparkSession, paths: Sequence[str], delivery_no: int
) -> DataFrame:
    """Read a non-empty micro-batch from :func:`stream_new_files` as :func:`read_log_files` would.

    Every ``seq`` is greater than those of all batches with a lower ``delivery_no``.
    """

    def add_file_number(files: DataFrame) -> DataFrame:
        position = array_position(
            typed_literal(sorted(paths), "array<string>"), col("path")
        )
        return files.withColumn(
            "file_no", position + delivery_no * MAX_FILES_PER_DELIVERY
        )

    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
    return _read_lines(spark, escaped_paths, False, add_file_number)


def _read_lines(
    spark: SparkSession, paths: list[str], recursive: bool, numbered: FileNumberingFn
) -> DataFrame:
    scan = spark.read.text(paths, recursiveFileLookup=recursive)
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=recursive)
    files = _build_file_metadata(
        listing, _is_readable_by_arrow(qualify_path(spark, paths[0])), numbered
    )
    bom_buckets = [
        row[0] for row in files.where("is_marked").select("bucket").distinct().collect()
    ]
    file_metadata = files.select(*_FILE_KEY, "file_no", "is_marked")
    if bom_buckets:
        # Spark pushes this filter down to the file listing, so each file is still read only once.
        may_have_bom = expr(
            f"{_NAME_BUCKET_SQL} in ({', '.join(map(str, bom_buckets))})"
        )
        restored = _restore_bom(scan.where(may_have_bom), file_metadata)
        lines = _join_file_metadata(
            scan.where(~may_have_bom), file_metadata
        ).unionByName(restored)
    else:
        lines = _join_file_metadata(scan, file_metadata)
    return lines.select(
        expr(_SEQ_SQL).cast("decimal(38, 0)").alias("seq"), "log_file", "line"
    )


def _build_file_metadata(
    listing: DataFrame, use_arrow: bool, numbered: FileNumberingFn
) -> DataFrame:
    """Materialize one row per file with a path-ordered ``file_no`` and the ``is_marked`` BOM flag.

    Tasks read only the first three bytes of each file, unless only Spark can access the storage.
    """
    columns = ["path", *_file_key(), expr(_NAME_BUCKET_SQL).alias("bucket")]
    if use_arrow:
        has_bom_udf = arrow_udf(_detect_bom_with_arrow, "boolean")
        metadata = numbered(listing.select(columns)).withColumn(
            "is_marked", has_bom_udf("path")
        )
    else:
        metadata = numbered(materialize(_detect_bom_with_spark(listing, columns)))
    return materialize(metadata.drop("path"))


def _detect_bom_with_spark(
    listing: DataFrame, columns: list[Column | str]
) -> DataFrame:
    """Flag files that start with a BOM, using Spark's own file system access.

    Spark's binary reader loads whole files and does not decompress them, so tasks check only
    small, uncompressed files. The driver reads the first three bytes of the others through the
    Hadoop file system that listed them.
    """
    spark, bom = listing.sparkSession, codecs.BOM_UTF8
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    use_driver = is_compressed | (col("_metadata.file_size") > WHOLE_FILE_BYTES)
    paths = (
        path for (path,) in listing.where(use_driver).select("path").toLocalIterator()
    )
    bom_rows = ((path, True) for path in filter_by_content_prefix(spark, paths, bom))
    bom_df = create_small_df(spark, bom_rows, "path string, is_marked boolean")
    checked = (
        listing.where(use_driver)
        .select(columns)
        .join(bom_df, "path", "left")
        .fillna(False)
    )
    has_bom = startswith("content", lit(bom)).alias("is_marked")
    return listing.where(~use_driver).select(*columns, has_bom).unionByName(checked)


def _file_key() -> list[Column]:
    """Hash the path to a 128-bit join key, so metadata for a million files can be broadcast."""
    return [
        xxhash64(lit(name), "_metadata.file_path").alias(name) for name in _FILE_KEY
    ]


def _with_file_number(files: DataFrame) -> DataFrame:
    """Add a ``file_no`` column that increases in path order.

    The partition count is fixed because even a short list of files can be slow to open.
    """
    partitioned = files.repartitionByRange(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return partitioned.sortWithinPartitions("path").withColumn(
        "file_no", expr(_FILE_NUMBER_SQL)
    )


def _detect_bom_with_arrow(paths: pa.Array) -> pa.Array:
    def has_bom(path: str) -> bool:
        file_system, arrow_path = _resolve_arrow_path(path)
        compression = "detect" if arrow_path.endswith((".gz", ".bz2", ".zst")) else None
        with file_system.open_input_stream(arrow_path, compression) as stream:
            return stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

    return pa.array(map(has_bom, paths.to_pylist()), pa.bool_())


def _is_readable_by_arrow(path: str) -> bool:
    """Return whether PyArrow can access ``path``.

    PyArrow may support the file system but lack the credentials configured for Spark.
    """
    try:
        file_system, arrow_path = _resolve_arrow_path(path)
        file_system.get_file_info(arrow_path)
    except (OSError, pa.ArrowException):
        return False
    return True


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _join_file_metadata(
    scan: DataFrame, files: DataFrame, *extra_columns: Column
) -> DataFrame:
    lines = scan.select(
        col("_metadata.file_path").alias("log_file"),
        col("_metadata.file_block_start").alias("split_start"),
        expr(_ROW_IN_PARTITION_SQL).alias("row_no"),
        col("value").alias("line"),
        *_file_key(),
        *extra_columns,
    )
    return lookup_join(
        lines, files, _FILE_KEY, "inner", row_id=["split_start", "row_no"]
    )


def _restore_bom(scan: DataFrame, files: DataFrame) -> DataFrame:
    lines = _join_file_metadata(
        scan, files, _is_first_row_of_split().alias("opens_split")
    )
    bom_stripped = expr("is_marked and split_start = 0 and opens_split")
    restored = when(bom_stripped, concat(lit("\ufeff"), "line")).otherwise(col("line"))
    return lines.withColumn("line", restored).drop("opens_split")


def _is_first_row_of_split() -> Column:
    """Return a boolean column that flags the first row of each input split.

    A task reads its splits sequentially, so a split starts wherever the split ID differs from the
    previous row's. Only one integer per row is sent to Python, with no sort or shuffle.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for split_ids in map(np.asarray, batches):
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    # Marking the UDF non-deterministic prevents filter pushdown past it, so it sees every row.
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return differs_from_previous.asNondeterministic()(split_id)
