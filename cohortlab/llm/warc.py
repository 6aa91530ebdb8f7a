"""Write WARC archives and make monolithic gzip archives splittable.

A monolithic gzip file can only be read sequentially, by a single task. The normaliser decompresses
it once, rewrites each record as a separate gzip member and writes a sidecar index of their offsets.
Any task can then read any range of records.

Tasks stream the files through PyArrow, so the folders must be on a file system supported by both
PyArrow and Spark: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlab.llm.warc_format import RECORD_END, CorruptArchiveError, read_records
from cohortlab.operators.joins import lookup_join, get_shuffle_partitions
from cohortlab.sources.files import count_matches, resolve_hadoop_path, qualify_path
from cohortlab.sources.scratch import materialize

_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, type string, id string, uri string"
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_BUFFER_BYTES = 2**20
_RANGE_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to monolithic gzip files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the rest as revisits that reference it and omit the payload. Null
    html becomes an empty payload and a null url becomes ``about:blank``. A page with a null id is
    always a response, and duplicate rows produce duplicate records. Other columns are ignored,
    pages are never truncated, and empty input produces no records.
    """
    df = pages.selectExpr(
        "bigint(page_id)", "string(url)", "coalesce(string(html), '') as html"
    )
    df = df.withColumn("digest", sha2("html", 256))
    by_digest = df.where(octet_length("html") >= min_revisit_bytes).groupBy("digest")
    id_bounds = by_digest.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    duplicate_digests = materialize(
        id_bounds.where("first_id < last_id").drop("last_id")
    )
    records = lookup_join(
        df, duplicate_digests, ["digest"], "left", ["page_id"]
    ).select(_format_record((date or datetime.now()).astimezone(timezone.utc)))
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each archive in ``source`` to the new folder ``target``, with a sidecar index.

    Returns one ``(source, archive, n_records, error)`` row per file. Input files may use any gzip
    layout or be uncompressed. For a corrupt file, the records before the corruption are kept and
    ``error`` is set. The index is JSON Lines with the fields ``archive``, ``offset``, ``length``,
    ``type``, ``id`` and ``uri``.

    Each task holds one record in memory at a time. Writes are atomic and idempotent, so tasks can
    be retried safely after an executor is lost.
    """
    if count_matches(spark, f"{target}/*"):
        raise FileExistsError(f"{target} is not empty")
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path)
    folder = qualify_path(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _normalise_archive(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _MANIFEST_SCHEMA)

    paths = spark.read.format("binaryFile").load(source).select("path")
    return materialize(
        paths.mapInArrow(normalise_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes from a folder of normalised archives."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter="*.idx"
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch ``(archive, offset, fields, payload)`` for each row of an optionally filtered index.

    Only the listed gzip members are read, and each archive's byte ranges are spread across tasks.
    """
    root = qualify_path(index.sparkSession, folder)

    def fetch_range(entries: pa.Table) -> pa.Table:
        archive, rows = entries["archive"][0].as_py(), []
        byte_spans = sorted(
            zip(entries["offset"].to_pylist(), entries["length"].to_pylist())
        )
        file_system, path = _resolve_filesystem(f"{root}/{archive}")
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            for offset, length in byte_spans:
                stream.seek(offset)
                member = zlib.decompress(stream.read(length), _GZIP_FORMAT)
                (record,) = read_records(io.BytesIO(member))
                rows.append((archive, offset, record.fields, record.payload))
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_RECORDS_SCHEMA)))

    ranges = index.selectExpr(
        "archive", "offset", "length", f"offset div {_RANGE_BYTES} as range"
    )
    # A small index can drive a lot of I/O, so AQE must not coalesce its partitions.
    partitioned = ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", "range"
    )
    return partitioned.groupBy("archive", "range").applyInArrow(
        fetch_range, from_arrow_schema(_RECORDS_SCHEMA)
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each record.

    The size and SHA-256 digest are computed from the fetched payload. For a revisit they come from
    the referenced response, and are null if that response is missing.
    """
    metadata = materialize(
        records.selectExpr(
            "try_cast(fields['page-id'] as bigint) as page_id",
            "bigint(octet_length(payload)) as payload_bytes",
            "sha2(payload, 256) as payload_digest",
            "fields['warc-type'] as record_type",
            "fields['warc-record-id'] as record_id",
            "fields['warc-refers-to'] as target_id",
        )
    )
    target_ids = metadata.selectExpr("target_id as record_id").dropna().distinct()
    referenced = metadata.join(target_ids, "record_id").selectExpr(
        "record_id as target_id",
        "page_id as refers_to",
        "payload_bytes",
        "payload_digest",
    )
    originals = materialize(referenced.distinct())
    revisits = metadata.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(revisits, originals, ["target_id"], "left", ["page_id"])
    non_revisits = metadata.where("record_type is distinct from 'revisit'")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id", "target_id"
    )


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive the id of the response it references."""
    name = concat_ws(":", id_column, "digest")
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_record(date: datetime) -> Column:
    is_revisit = coalesce(col("page_id") > col("first_id"), lit(False))
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, "").otherwise(col("html"))
    block = concat(format_string(http_header, octet_length("html")), body)
    escaped_url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{date:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, profile),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block)


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = re.sub(r"(\.(warc|txt|gz))+$", "", source.rpartition("/")[2])
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    n_records, offset, error = 0, 0, None
    file_system, path = _resolve_filesystem(source)
    with (
        io.BufferedReader(
            file_system.open_input_stream(path, None), _BUFFER_BYTES
        ) as raw,
        _atomic_write(f"{folder}/{name}.idx") as index,
        _atomic_write(f"{folder}/{name}") as archive,
    ):
        decompressed = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            for record in read_records(decompressed):
                member = zlib.compress(record.to_bytes(), level, _GZIP_FORMAT)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "type": record.fields.get("warc-type"),
                    "id": record.fields.get("warc-record-id"),
                    "uri": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "archive": name, "n_records": n_records, "error": error}


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )
