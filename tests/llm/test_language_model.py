from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm.bloom import LogFrequencyFilter, estimate_counts
from cohortlab.llm.language_model import LanguageModel, ModelOptions
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import assert_rows

BOUNDARY = " "


def brute_force_scores(
    training: list, eval_rows: list[tuple], options: ModelOptions
) -> list[tuple]:
    """Compute the expected scores, assuming the Bloom filter has no false positives."""

    def get_ngrams(text):
        tokens = [BOUNDARY] * (options.order - 1) + words(text) + [BOUNDARY]
        return list(zip(*(tokens[offset:] for offset in range(options.order))))

    def quantised_count(ngram):
        return float(estimate_counts(counts[ngram].bit_length()))

    def probability(ngram, position):
        prob = (quantised_count(ngram[-1:]) + 0.1) / smoothed_total
        for n in range(2, options.order + 1):
            context_count = quantised_count(ngram[-n:-1]) if position or n == 2 else 0
            weight = (
                options.context_weight
                * context_count
                / (context_count + options.context_prior)
            )
            prob += weight * (
                quantised_count(ngram[-n:]) / max(context_count, 1) - prob
            )
        return prob

    ngrams = [ngram for text in training for ngram in get_ngrams(text)]
    counts = Counter(
        ngram[offset:] for ngram in ngrams for offset in range(options.order)
    )
    smoothed_total = len(ngrams) + 0.1 * (len({ngram[-1] for ngram in ngrams}) + 1)
    rows = []
    for doc_id, text in eval_rows:
        unigram_counts = [counts[ngram[-1:]] for ngram in get_ngrams(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in unigram_counts
        )
        score = sum(
            math.log10(probability(ngram, i))
            for i, ngram in enumerate(get_ngrams(text))
        )
        rows.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
            )
        )
    return rows


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bloom = LogFrequencyFilter.build(keys, counts, bits_per_entry=12)
    errors = bloom.levels(keys).astype(int) - [
        count.bit_length() for count in counts.tolist()
    ]
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.02
    assert (bloom.levels(absent_keys) > 0).mean() < 0.02


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, order):
    rng = random.Random(order)
    options = ModelOptions(order, bits_per_entry=20_000)
    training = [
        generate_text(rng, rng.randint(0, 30)) for _ in range(40)
    ] * 2 + EDGE_CASE_TEXTS
    eval_rows = [
        *enumerate(training),
        (None, generate_text(rng, 200)),
        (1, "LA la Unheard"),
        (1, None),
    ]
    model = LanguageModel.fit(documents(spark, enumerate(training)), options)
    assert_rows(
        model.score(documents(spark, eval_rows)),
        brute_force_scores(training, eval_rows, options),
    )


@pytest.mark.usefixtures("either_plan")
def test_duplicate_rows_are_each_counted_and_scored(spark):
    rng = random.Random(4)
    options = ModelOptions(bits_per_entry=20_000)
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in range(40)] + [
        (None, generate_text(rng, 20))
    ] * 300
    docs = documents(spark, rows)
    texts = [text for _, text in rows]
    assert_rows(
        LanguageModel.fit(docs, options).score(docs),
        brute_force_scores(texts, rows, options),
    )


def test_held_out_text_scores_higher_in_original_word_order(spark):
    rng = random.Random(0)
    phrases = [generate_text(rng, 4) for _ in range(50)]
    *training, held_out = (" ".join(rng.choices(phrases, k=30)) for _ in range(100))
    shuffled = " ".join(rng.sample(held_out.split(), 120))
    model = LanguageModel.fit(documents(spark, enumerate(training)))
    original_row, shuffled_row = sorted(
        model.score(documents(spark, enumerate([held_out, shuffled]))).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > original_row.base_score + 50 > shuffled_row.score + 50


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert_rows(model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
