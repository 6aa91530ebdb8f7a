"""Tests for the corpus queries and pipeline, using sample and synthetic tables."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlab.llm import queries, queries_sql
from cohortlab.llm.packing import explode_sequence_pieces
from cohortlab.sources.tables import table_path
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
QUERIES = [
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.license_labels,
    queries.quality_scores,
    queries.language_model_scores,
    queries.embedding_neighbours,
    queries.secret_spans,
    queries.near_duplicate_components,
    queries.archived_pages,
    queries.document_token_counts,
    corpus_pipeline.run,
]

pytestmark = pytest.mark.usefixtures("scalable_plans")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def write_tables_with_conflicts(
    sample_dir: str, output_dir: Path, **tables: list[dict]
) -> str:
    """Write tables with the sample schemas plus conflicting columns; omitted tables are empty."""
    for name in TABLES:
        sample_schema = pq.read_schema(table_path(sample_dir, name))
        schema = pa.schema(
            [
                *sample_schema,
                *((extra, pa.string()) for extra in CONFLICTING_COLUMNS.split()),
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(output_dir, name),
        )
    return str(output_dir)


def is_held_out(doc_id: int, n_buckets: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_buckets == 0


def token_ids(texts: dict) -> dict[int, np.ndarray]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    encodings = Tokenizer.from_file(path).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    assert not query(spark, write_tables_with_conflicts(sample_dir, tmp_path)).collect()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_handles_all_null_rows(spark, sample_dir, tmp_path, query):
    data_dir = write_tables_with_conflicts(
        sample_dir, tmp_path, **dict.fromkeys(TABLES, [{}, {}])
    )
    rows = query(spark, data_dir).collect()
    assert len(rows) == (
        0 if query in (queries.embedding_neighbours, corpus_pipeline.run) else 2
    )


@pytest.mark.parametrize("name", ["NEAR_DUPLICATE_COMPONENTS", "ARCHIVED_PAGES"])
def test_query_matches_sql(spark, sample_dir, name):
    result = getattr(queries, name.lower())(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    texts, languages = (
        column(sample_dir, "documents", name) for name in ("text", "lang")
    )
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 5) for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.94
    )
    mislabelled_docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if is_held_out(doc_id, 5) else languages[doc_id],
        }
        for doc_id, text in texts.items()
    ]
    mislabelled_dir = write_tables_with_conflicts(
        sample_dir, tmp_path, documents=mislabelled_docs
    )
    assert_rows(
        queries.language_predictions(spark, mislabelled_dir), rows, tolerance=1e-5
    )


def test_held_out_quality_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels = column(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.99
    )
    flipped = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id, 5)}
        for doc_id, label in labels.items()
    ]
    texts = column(data_dir, "documents", "text")
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    mislabelled_dir = write_tables_with_conflicts(
        sample_dir, tmp_path, documents=docs, labels=flipped
    )
    assert_rows(queries.quality_scores(spark, mislabelled_dir), rows, tolerance=1e-6)


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 10) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_piece_checksums_match_document_token_ids(spark, sample_dir):
    ids = token_ids(column(sample_dir, "documents", "text"))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) <= n_tokens / 2040 + 1
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: generate_text(rng, 120) for doc_id in range(20)}
    benchmark_text = generate_text(rng, 25)
    secret_context = generate_text(rng, 50)
    # The password is a dummy test value.
    rejected_texts = [
        None,
        "404",
        clean[0],
        f"{clean[1]} more",
        f"{generate_text(rng, 80)} {benchmark_text}",
    ]
    texts = [*clean.values(), f"{secret_context} password=hunter22", *rejected_texts]
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "south"}
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": docs + docs[:3],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    sequences = corpus_pipeline.run(
        spark, write_tables_with_conflicts(sample_dir, tmp_path, **tables)
    )

    packed = {}
    for piece in explode_sequence_pieces(sequences).orderBy("start").collect():
        packed[piece.doc_id] = packed.get(piece.doc_id, b"") + piece.token_ids
    expected = token_ids(clean | {20: f"{secret_context} <SECRET>"})
    assert packed == {doc_id: ids.tobytes() for doc_id, ids in expected.items()}
