"""Tests for WARC handling. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from cohortlab.llm import warc
from cohortlab.sources.small import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows


def make_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def normalise(spark, tmp_path: Path, **files: bytes):
    (tmp_path / "in put").mkdir()
    for name, content in files.items():
        (tmp_path / "in put" / f"{name} é%20.warc.gz").write_bytes(content)
    manifest = warc.normalise_archives(
        spark, str(tmp_path / "in put"), str(tmp_path / "out")
    )
    return {row.archive.split()[0]: row for row in manifest.collect()}


def test_pages_round_trip_through_archives(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    adversarial_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00🙂" * 100_000
    htmls = [
        (5, large_html),
        (3, large_html),
        (3, large_html),
        (9, large_html),
        (None, large_html),
        (1, small_html),
        (2, small_html),
    ]
    htmls += [(6, None), (7, ""), (8, adversarial_html)]
    urls = [None, "http://example.com/\r\nContent-Length: 1"]
    rows = [(page_id, urls[i % 2], html) for i, (page_id, html) in enumerate(htmls)]
    pages = with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )
    raw_dir = str(tmp_path / "whole")
    normalised_dir = str(tmp_path / "split")
    warc.write_archives(pages, raw_dir)
    assert (
        warc.normalise_archives(spark, raw_dir, normalised_dir)
        .where("error is not null")
        .isEmpty()
    )
    records = warc.fetch_records(warc.read_index(spark, normalised_dir), normalised_dir)

    payloads = [
        (page_id, (html or "").encode(), page_id in (5, 9)) for page_id, html in htmls
    ]
    stored_payloads = [
        (b"" if is_revisit else data,) for _, data, is_revisit in payloads
    ]
    assert_rows(records.select("payload"), stored_payloads)
    record_metadata = {False: ("response", None), True: ("revisit", 3)}
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            *record_metadata[is_revisit],
        )
        for page_id, data, is_revisit in payloads
    ]
    assert_rows(warc.describe_pages(records), expected)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        make_warc_record(random.Random(size).randbytes(size))
        for size in (0, 10, 3_000_000, 7)
    ]
    manifest = normalise(
        spark,
        tmp_path,
        monolithic=gzip.compress(b"".join(records)),
        members=b"".join(map(gzip.compress, records)),
        plain=b"".join(records),
    )
    assert len(manifest) == 3
    for row in manifest.values():
        data = (tmp_path / "out" / row.archive).read_bytes()
        index = map(
            json.loads,
            (tmp_path / "out" / f"{row.archive}.idx").read_text().splitlines(),
        )
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert b"".join(members) == data
        assert list(map(gzip.decompress, members)) == records
        assert (row.n_records, row.error) == (4, None)

    last_entries = warc.read_index(spark, str(tmp_path / "out")).where(
        "offset > 3000000"
    )
    fetched = warc.fetch_records(last_entries, str(tmp_path / "out")).select("payload")
    assert_rows(fetched, [(random.Random(7).randbytes(7),)] * 3)


def test_corrupt_archive_keeps_leading_records_and_reports_error(spark, tmp_path):
    valid_record = make_warc_record(b"fine")
    large_record = make_warc_record(random.Random(0).randbytes(500_000))
    manifest = normalise(
        spark,
        tmp_path,
        cut=gzip.compress(valid_record + large_record)[:-5000],
        short=valid_record + large_record[:-5000],
        stray=valid_record + b"not a record\r\n",
        unsized=valid_record + b"WARC/1.0\r\n\r\n",
    )
    assert [(row.n_records, bool(row.error)) for row in manifest.values()] == [
        (1, True)
    ] * 4


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "thesis.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        normalise(spark, tmp_path, any=make_warc_record(b""))
