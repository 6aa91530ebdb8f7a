"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import compress, islice

from pyspark.sql import SparkSession

# Writer option that creates a ``_SUCCESS`` marker when a write completes.
MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MAX_OPEN_FILES = 32
_PATHS_PER_BATCH = 4096


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so it resolves consistently on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def _glob_statuses(spark: SparkSession, pattern: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob_statuses(spark, pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory's files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def filter_by_content_prefix(
    spark: SparkSession, paths: Iterable[str], prefix: bytes
) -> Iterator[str]:
    """Yield paths whose decompressed content starts with ``prefix``, reading only those bytes."""
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codecs = codec_factory(spark._jsc.hadoopConfiguration())
    path_iter = iter(paths)

    def starts_with_prefix(path: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        codec = codecs.getCodec(hadoop_path)
        with closing(file_system.open(hadoop_path)) as raw_stream:
            if codec is None:
                return raw_stream.readNBytes(len(prefix)) == prefix
            with closing(codec.createInputStream(raw_stream)) as decompressed_stream:
                return decompressed_stream.readNBytes(len(prefix)) == prefix

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        while batch := list(islice(path_iter, _PATHS_PER_BATCH)):
            yield from compress(batch, pool.map(starts_with_prefix, batch))


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named directory that the caller created during this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
