from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlab.llm.packing import (
    PackingPolicy,
    Piece,
    pack_best_fit,
    pack_documents,
    explode_sequence_pieces,
)
from cohortlab.llm.tokenizing import (
    ID_TYPE,
    BroadcastTokenizer,
    TextEncoder,
    WordEncoder,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = [*"aZéÉßµªİΣ1.,'`!<|> \t\n\x1c\x85\u0301\u030c\u3000🙂"]
FRAGMENTS += ["'s", "J", "<|endoftext|>"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def test_cached_word_encoder_matches_text_encoder():
    tokenizer_json = Path(vocabulary(WORD_VOCABULARY)).read_text("utf-8")
    word_encoder = WordEncoder(tokenizer_json, max_words=50)
    text_encoder = TextEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
    def assert_encoders_agree(texts):
        batch = pa.array(["skipped", *texts], pa.string())[1:]
        assert word_encoder.encode(batch) == text_encoder.encode(batch)

    assert_encoders_agree()


def test_best_fit_picks_tightest_window_and_closes_fullest():
    policy = PackingPolicy(length=10, max_padding=1, open_windows=2)
    windows = pack_best_fit(make_pieces([5, 7, 2, 6, 4, 5]), policy)
    assert [[piece.doc_id for piece in w.pieces] for w in windows] == [
        [1, 2],
        [3, 4],
        [0, 5],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(0, 5), st.integers(1, 4))
def test_only_final_open_windows_may_exceed_max_padding(
    lengths, max_padding, open_windows
):
    windows = list(
        pack_best_fit(
            make_pieces(lengths), PackingPolicy(20, max_padding, open_windows)
        )
    )
    assert all(0 <= window.room <= max_padding for window in windows[:-open_windows])
    pieces = [piece for window in windows for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert packed == [
        (doc_id, token) for doc_id, size in enumerate(lengths) for token in range(size)
    ]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_packing_round_trips_every_document(spark, name):
    rng = random.Random(0)
    policy = PackingPolicy(256, max_padding=2, open_windows=4, fan_in=2)
    texts = [
        generate_text(rng, int(rng.expovariate(0.02))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    tokenizer = BroadcastTokenizer(
        spark, vocabulary(name), by_word=name == WORD_VOCABULARY
    )
    docs = documents(spark, enumerate(texts)).repartition(9)
    sequences = pack_documents(docs, tokenizer, 1, policy)

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(not 254 <= row.n_tokens <= 256 for row in rows) <= 1
    for row in rows:
        boundaries = np.cumsum([0, *(piece.length for piece in row.pieces)]).tolist()
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == boundaries

    restored = defaultdict(list)
    encode = Tokenizer.from_file(vocabulary(name)).encode
    expected = {
        n: [*encode(t or "", add_special_tokens=False).ids, 1]
        for n, t in enumerate(texts)
    }
    for piece in explode_sequence_pieces(sequences).orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        restored[piece.doc_id] += np.frombuffer(piece.token_ids, ID_TYPE).tolist()
    assert restored == expected


def test_packs_rows_with_null_or_duplicate_ids(spark):
    docs = documents(spark, [(None, "a"), (5, "a"), (5, "a")])
    (row,) = pack_documents(
        docs, BroadcastTokenizer(spark, vocabulary(WORD_VOCABULARY)), 1
    ).collect()
    assert sorted(piece.doc_id or 0 for piece in row.pieces) == [0, 5, 5]
