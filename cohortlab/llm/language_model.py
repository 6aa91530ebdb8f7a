"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.bloom import MAX_LEVEL, LogFrequencyFilter, estimate_counts
from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.key_table import KeyTable, Shard, stored_counts
from cohortlab.llm.words import RaggedArray, hash_ngrams, hash_words, ranges

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_UNIGRAM_BIT = np.uint64(1)
# Higher-order n-grams are only looked up in the Bloom filter, so a 48-bit fingerprint is enough:
# even with 10 ** 12 n-grams, hash collisions are rarer than the filter's false positives.
_FINGERPRINT_BITS = np.uint64(2**64 - 2**16)


class NGrams(NamedTuple):
    """Keys of the n-grams ending at each token in a batch: all unigrams, then bigrams, etc."""

    keys: np.ndarray
    n_tokens: np.ndarray


@dataclass(frozen=True)
class ModelOptions:
    """Settings for an unpruned, interpolated model of n-grams up to ``order`` words.

    Unigram probabilities use additive smoothing with ``pseudo_count``. Each longer context seen
    ``c`` times gets the interpolation weight ``context_weight * c / (c + context_prior)``.
    Twelve bits per entry give the Bloom filter a false positive rate of about 1%.
    """

    order: int = 2
    pseudo_count: float = 0.1
    context_weight: float = 0.3
    context_prior: float = 1.0
    bits_per_entry: int = 12

    def parse(self, texts: pa.Array) -> NGrams:
        words = hash_words(texts)
        padded = words.padded(self.order - 1, 1)
        n_tokens = words.sizes + 1
        ends = ranges(padded.offsets[:-1] + self.order - 1, n_tokens)
        keys = np.stack(
            [hash_ngrams(padded.values, n + 1)[ends - n] for n in range(self.order)]
        )
        keys[0] |= _UNIGRAM_BIT
        keys[1:] &= _FINGERPRINT_BITS
        return NGrams(keys.ravel(), n_tokens)

    def summarize(self, keys: np.ndarray, counts: np.ndarray) -> Shard:
        """Build a shard with a Bloom filter of all n-grams and the exact unigram counts."""
        bloom = LogFrequencyFilter.build(keys, counts, self.bits_per_entry)
        is_unigram = (keys & _UNIGRAM_BIT) > 0
        totals = [int(counts[is_unigram].sum()), int(is_unigram.sum())]
        return Shard([bloom.words, keys[is_unigram], counts[is_unigram]], totals)

    def probabilities(
        self, counts: np.ndarray, text_starts: np.ndarray, normalizer: float
    ) -> np.ndarray:
        """Compute token probabilities from n-gram counts, given each text's start offset."""
        ngram_counts = counts[0]
        probability = np.minimum((ngram_counts + self.pseudo_count) / normalizer, 1)
        for n, raw_counts in enumerate(counts[1:], 2):
            # A text's first token follows another text's end token, whose count equals the
            # start-of-text count. Longer contexts do not apply at that position.
            context_counts = np.roll(ngram_counts, 1)
            if n > 2:
                context_counts[text_starts] = 0
            # An n-gram cannot outnumber its suffix; capping its count removes many false positives.
            ngram_counts = np.minimum(raw_counts, ngram_counts)
            weight = (
                self.context_weight
                * context_counts
                / (context_counts + self.context_prior)
            )
            estimate = np.minimum(ngram_counts, context_counts) / np.maximum(
                context_counts, 1
            )
            probability += weight * (estimate - probability)
        return probability


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model of a corpus with ``n_tokens`` total and ``n_distinct`` distinct tokens.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. Tokens
    are identified by a 63-bit hash, and higher-order n-grams by a 48-bit hash.
    """

    options: ModelOptions
    table: KeyTable
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, options: ModelOptions = ModelOptions()
    ) -> LanguageModel:
        """Count all n-grams in the ``text`` column, without deduplicating rows."""
        table = KeyTable.count(docs, options.parse, options.summarize, _probe)
        return cls(options, table, table.total(0), table.total(1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each row of ``docs``.

        ``score`` is the log10 probability of the full text, using only the Bloom filter.
        ``base_score`` uses exact unigram counts instead, and ``n_known`` counts the tokens seen in
        training. Null or empty text is scored as a single end token, and a model fitted on an empty
        corpus scores everything 0. IDs are passed through, including nulls and duplicates, and
        other columns are ignored.
        """
        options = self.options
        normalizer = self.n_tokens + options.pseudo_count * (self.n_distinct + 1)

        def score_batch(
            batch: pa.RecordBatch, ngrams: NGrams, values: np.ndarray
        ) -> pa.RecordBatch:
            packed = values.view(np.int64).reshape(options.order, -1)
            exact = RaggedArray.of_sizes(packed[0] // (MAX_LEVEL + 1), ngrams.n_tokens)
            counts = estimate_counts(packed & MAX_LEVEL)
            smoothed = options.probabilities(counts, exact.offsets[:-1], normalizer)
            scores = {
                "doc_id": batch["doc_id"],
                "n_tokens": ngrams.n_tokens,
                "n_known": exact.reduce(exact.values > 0),
                "base_score": exact.reduce(
                    np.log10((exact.values + options.pseudo_count) / normalizer)
                ),
                "score": exact.reduce(np.log10(smoothed)),
            }
            return pa.record_batch(scores)

        return self.table.consult(select_id_and_text(docs), score_batch, _SCORES_SCHEMA)


def _probe(arrays: Sequence[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Look up each key's Bloom filter level, packing exact unigram counts into the higher bits."""
    values = LogFrequencyFilter(arrays[0]).levels(keys)
    unigram_idx = np.flatnonzero(keys & _UNIGRAM_BIT)
    values[unigram_idx] += stored_counts(arrays[1:], keys[unigram_idx]) * np.uint64(
        MAX_LEVEL + 1
    )
    return values
