from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm.batches import sum_over_partitions
from cohortlab.llm.words import hash_words, shingles, iter_text_slices
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("aAb \t\n\x00\x0b\x1cé\u3000", max_size=60), max_size=8
)


def assert_hashes_match_equality(hashes: np.ndarray, items: list) -> None:
    """Assert that two items have the same hash if and only if they are equal."""
    pairs = set(zip(hashes.tolist(), items, strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashed = hash_words(pa.array(texts, pa.string()))
    assert hashed.sizes.tolist() == [len(words(text)) for text in texts]
    assert_hashes_match_equality(
        hashed.values, [word for text in texts for word in words(text)]
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert_hashes_match_equality(
        hash_words(pa.array([" ".join(variants * 2)])).values, variants * 2
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_are_word_ngrams_or_entire_short_text(texts, width):
    expected = [
        tuple(tokens[start : start + width])
        for tokens in map(words, texts)
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    actual = shingles(hash_words(pa.array(texts, pa.string())), width)
    assert_hashes_match_equality(actual.values, expected)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 100))
def test_slices_cover_all_texts_in_order(texts, max_bytes):
    chunks = [
        texts[text_slice]
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(chunks)
    assert sum(chunks, []) == texts


def test_sum_over_partitions_matches_global_sum(spark):
    def accumulate(acc, batch):
        np.add.at(acc.ravel(), np.asarray(batch["id"]) ** 2 % acc.size, 1)

    total = sum_over_partitions(
        spark.range(9000, numPartitions=7), accumulate, (50, 101)
    )
    assert (
        total.ravel() == np.bincount(np.arange(9000) ** 2 % 5050, minlength=5050)
    ).all()
    assert not sum_over_partitions(spark.range(0), accumulate, (3,)).any()
