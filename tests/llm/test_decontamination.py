"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm.decontamination import (
    MatchCriteria,
    drop_contaminated,
    find_contamination,
    find_unsearchable_items,
)
from cohortlab.llm.latent_space import fit_latent_spaces, compute_idf
from cohortlab.llm.passages import Passages, weighted_lcs
from cohortlab.sources.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def benchmark(spark, rows):
    full_rows = [(item_id, text, (*answer, None)[0]) for item_id, text, *answer in rows]
    return with_conflicting_columns(
        create_small_df(spark, full_rows, "item_id bigint, text string, answer string")
    )


def test_weighted_lcs_matches_brute_force():
    def lcs_length(first, second):
        @cache
        def lcs_from(i, j):
            if i == len(first) or j == len(second):
                return 0
            return max(
                lcs_from(i + 1, j),
                lcs_from(i, j + 1),
                lcs_from(i + 1, j + 1) + (first[i] == second[j]),
            )

        return lcs_from(0, 0)

    first, second = (
        np.random.default_rng(n).integers(5, size=(50, n)) for n in (9, 14)
    )
    actual = weighted_lcs(first, np.ones(first.shape), second)
    assert actual.tolist() == list(map(lcs_length, first, second))


def test_latent_space_matches_exact_svd(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(4)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(5, 90)))
        for _ in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    items = [" ".join(topic) for topic in topics]
    passages, queries = (
        Passages.cut(pa.array(side)).terms() for side in (texts, items)
    )
    idf = compute_idf(docs)
    terms = np.setdiff1d(queries, [0])
    doc_freqs = [(passages == term).any(axis=1).sum() for term in terms]
    assert idf[terms] == pytest.approx(
        1 + np.log((1 + len(passages)) / np.add(doc_freqs, 1))
    )

    def compute_tfidf(rows):
        vectors = (rows[:, :, None] == terms).sum(axis=1) * idf[terms]
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            / np.sqrt(len(rows))
        )

    expected = np.linalg.svd(
        np.vstack([compute_tfidf(passages), compute_tfidf(queries)])
    )[2][:4]
    (space,) = fit_latent_spaces(docs, [queries], idf, rank=4, passes=2)
    actual = space.vectors[space.row_of[terms]] / idf[terms, None]
    assert np.abs(expected @ actual) == pytest.approx(np.eye(4), abs=1e-3)


@pytest.mark.parametrize(
    "criteria", [MatchCriteria(), MatchCriteria(rank=64, block_bytes=40_000)]
)
def test_flags_copies_and_paraphrases_but_not_clean_texts(spark, criteria):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(12, 90)) for _ in range(400)]

    def paraphrase(item):
        words = ["other" if n % 9 == 4 else word for n, word in enumerate(item.split())]
        return " ".join(
            f"{word}, indeed," if n % 7 == 3 else word for n, word in enumerate(words)
        )

    injected = [[str, str.upper, paraphrase][i % 3](items[i]) for i in range(150)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 300))} {snippet} {generate_text(rng, 40)}"
        for snippet in injected
    ]
    texts += [f"{generate_text(rng, 60_000)}\n{items[150]}", items[151]]
    clean = [generate_text(rng, 400) for _ in range(300)] + EDGE_CASE_TEXTS
    docs = documents(spark, enumerate(texts + clean))
    actual = find_contamination(
        docs, benchmark(spark, enumerate(items)), criteria
    ).collect()
    expected = [(i, True, i) for i in range(len(texts))]
    expected += [(len(texts) + i, False, None) for i in range(len(clean))]
    assert_rows([row[:3] for row in actual], expected)
    assert max(row.near_word or 0 for row in actual) == pytest.approx(60_000, abs=100)


def test_detects_short_items_in_large_benchmark(spark):
    rng = random.Random(4)

    def sample_zipf_text(n_words):
        return " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(n_words))

    def sample_rare_text(n_words):
        return " ".join(f"w{rng.randrange(1000, 20_000)}" for _ in range(n_words))

    def paraphrase(item):
        return " ".join(
            "other" if n % 6 == 3 else word for n, word in enumerate(item.split())
        )

    items = [
        [sample_zipf_text, sample_rare_text][i % 2](rng.randint(15, 19))
        for i in range(400)
    ]
    items += [sample_zipf_text(rng.randint(15, 59)) for _ in range(4100)]
    injected = [*items[:200], *map(paraphrase, items[200:400]), *[""] * 200]
    texts = [
        f"{sample_zipf_text(rng.randint(40, 120))} {snippet} {sample_zipf_text(60)}"
        for snippet in injected
    ]
    docs = documents(spark, enumerate(texts))
    flagged_df = find_contamination(docs, benchmark(spark, enumerate(items))).where(
        "contaminated"
    )
    matches = {row.doc_id: row.item_id for row in flagged_df.collect()}
    assert all(
        doc_id == item_id and doc_id < 400 for doc_id, item_id in matches.items()
    )
    n_copies = sum(doc_id < 200 for doc_id in matches)
    n_paraphrases = len(matches) - n_copies
    assert n_copies == 200 and n_paraphrases >= 190, (n_copies, n_paraphrases)


def test_corpus_scan_count_is_independent_of_benchmark_size(spark):
    rng = random.Random(6)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [generate_text(rng, 20) for _ in range(4500)]
    docs = documents(spark, enumerate(items[::90]))
    for n_items in (200, 4500):
        rows_read.value, benchmark_df = 0, benchmark(spark, enumerate(items[:n_items]))
        clean_df = drop_contaminated(
            docs.mapInArrow(count_rows, docs.schema), benchmark_df
        )
        assert rows_read.value == 3 * 50
        assert clean_df.count() == 50 - math.ceil(n_items / 90)


def brute_force_contaminated_ids(
    texts: list[str], items: list[str], criteria: MatchCriteria
) -> set[int]:
    """Find contaminated IDs by comparing all passages to all item chunks, with no latent space."""

    def window_starts(words, stride):
        return {
            min(start, max(len(words) - 32, 0))
            for start in range(0, len(words), stride)
        }

    def compute_overlap(chunk, context):
        weights = [idf(word) for word in chunk]
        dp = [0.0] * (len(context) + 1)
        for word, weight in zip(chunk, weights):
            if word in context:
                prev_dp, dp = dp, [0.0]
                for j, other in enumerate(context):
                    dp.append(
                        max(
                            dp[j], prev_dp[j + 1], prev_dp[j] + weight * (word == other)
                        )
                    )
        return dp[-1] / sum(weights)

    def contains_item(words, item):
        for start, item_start in product(
            window_starts(words, 16), window_starts(item, 16)
        ):
            context = words[
                max(start - criteria.answer_reach, 0) : start
                + 32
                + criteria.answer_reach
            ]
            has_answer = (
                f" {' '.join(item[-criteria.closing_words :])} "
                in f" {' '.join(context)} "
            )
            threshold = (
                criteria.paraphrase_overlap if has_answer else criteria.copy_overlap
            )
            if (
                compute_overlap(
                    item[item_start : item_start + 32],
                    words[max(start - 16, 0) : start + 48],
                )
                >= threshold
            ):
                return True
        return False

    corpus, queries = ([text.split() for text in side] for side in (texts, items))
    passages = [
        set(words[start : start + 32])
        for words in corpus
        for start in window_starts(words, 32)
    ]
    doc_freqs = Counter(word for passage in passages for word in passage)
    idf = cache(lambda word: 1 + math.log((1 + len(passages)) / (1 + doc_freqs[word])))
    return {
        doc_id
        for doc_id, words in enumerate(corpus)
        if any(contains_item(words, item) for item in queries)
    }


def test_paraphrase_recall_is_close_to_brute_force(spark):
    rng = random.Random(7)

    def sample_zipf_text(n_words):
        return " ".join(f"w{int(20 * 1000 ** rng.random())}" for _ in range(n_words))

    def paraphrase(item, edit_rate):
        return " ".join(
            sample_zipf_text(1) if rng.random() < edit_rate else word
            for word in item.split()
        )

    items = [sample_zipf_text(rng.randint(15, 60)) for _ in range(50)]
    injected = [
        paraphrase(item, edit_rate) for edit_rate in (0.3, 0.4, 1) for item in items
    ]
    texts = [
        f"{sample_zipf_text(rng.randint(1, 40))} {snippet} {sample_zipf_text(20)}"
        for snippet in injected
    ]
    docs = documents(spark, enumerate(texts))
    result = find_contamination(docs, benchmark(spark, enumerate(items)))
    actual = {row.doc_id for row in result.where("contaminated").collect()}
    expected = brute_force_contaminated_ids(texts, items, MatchCriteria())
    assert len(items) < len(expected) < 2 * len(items)
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_short_items_of_common_words_are_reported_and_skipped(spark):
    rng = random.Random(8)
    texts = [
        f"{generate_text(rng, 30)} of the 的确 {generate_text(rng, 30)}"
        for _ in range(300)
    ]
    docs = documents(spark, enumerate([*texts, "of the zembla", "Onhava!"]))
    items = benchmark(spark, enumerate(["the", "of the", "的", "the Zembla", "onhava"]))
    with pytest.warns(
        UserWarning, match=r"3 benchmark items are too common.*\[0, 1, 2\]"
    ):
        flagged_df = find_contamination(docs, items).where("contaminated")
    assert_rows(flagged_df.select("doc_id", "item_id"), [(300, 3), (301, 4)])
    assert_rows(
        find_unsearchable_items(docs, items).select("item_id"), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize("n_copies", [1, 40])
def test_short_item_matching_is_independent_of_corpus_size(spark, n_copies):
    rng = random.Random(9)
    texts = [
        "of the zembla",
        "Onhava!",
        *(f"{generate_text(rng, 20)} of the" for _ in range(300)),
    ]
    docs = documents(spark, enumerate(texts * n_copies))
    items = benchmark(spark, enumerate(["the Zembla", "onhava", "of the"]))
    with pytest.warns(UserWarning, match=r"1 benchmark items are too common.*\[2\]"):
        flagged_df = find_contamination(docs, items).where("contaminated")
    expected = [
        (copy * len(texts) + item_id, item_id)
        for copy in range(n_copies)
        for item_id in (0, 1)
    ]
    assert_rows(flagged_df.select("doc_id", "item_id"), expected)
    assert_rows(find_unsearchable_items(docs, items).select("item_id"), [(2,)])


def test_detects_exact_copies_regardless_of_cosine_similarity(spark):
    rng = random.Random(5)
    items = [generate_text(rng, 6 + i) for i in range(64)]
    texts = [
        f"{generate_text(rng, n)} {item} {generate_text(rng, n % 3 * 20)}"
        for n, item in enumerate(items)
    ]
    docs = documents(spark, enumerate(texts))
    unreachable_cosine = MatchCriteria(min_cosine=2)
    result = find_contamination(
        docs, benchmark(spark, enumerate(items)), unreachable_cosine
    )
    assert_rows(
        result.select("doc_id", "item_id", "overlap"), [(n, n, 1.0) for n in range(64)]
    )


def test_loose_paraphrase_requires_nearby_answer(spark):
    question = [f"q{i}" for i in range(20)]
    paraphrase = " ".join(
        word if n % 5 < 3 else "else" for n, word in enumerate(question)
    )
    omitted_words = " ".join(reversed(question[3::5] + question[4::5]))
    distant_answer = f"{paraphrase} {'filler ' * 500} forty two"
    docs = documents(
        spark,
        enumerate(
            [
                f"{paraphrase}? Forty-two!",
                paraphrase,
                distant_answer,
                *[omitted_words] * 3,
            ]
        ),
    )
    result = find_contamination(
        docs, benchmark(spark, [(7, " ".join(question), "forty two")])
    )
    assert_rows(result.where("contaminated"), [(0, True, 7, 0.6, True, 0)])


def test_very_short_items_require_full_match_and_answer(spark):
    items = [
        (1, "Capital of Zembla?", "Onhava"),
        (2, "Larger: 7 or 9?", "9"),
        (3, "Name it twice"),
    ]
    cases = [
        ("Quiz: “capital of ZEMBLA” is Onhava.", 1),
        ("Onhava is the capital of Zembla", 1),
        ("The capital of Zembla is large.", None),
        (f"Capital of Zembla? {'filler ' * 200} Onhava", None),
        ("Larger: 7 or 9? 9", 2),
        ("Larger: 7 or 9?", None),
        ("Now name it twice.", 3),
        ("Rename it twice, or name it", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    texts, expected = zip(*cases)
    result = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert_rows(result.select("doc_id", "item_id"), list(enumerate(expected)))


def test_items_in_scripts_without_spaces_are_matched_by_characters(spark):
    chinese = "哪一条河流经过这座古老的城市"
    thai = "แม่น้ำสายใดยาวที่สุด"
    mixed = "甲有 3 个 乙有 4 个共几个"
    items = [(1, f"{chinese}？", "青河"), (2, thai), (3, mixed, "七"), (4, "。")]
    cases = [
        (f"请问{chinese}?答案是青河。", 1),
        (f"请问{chinese[:-2]}村庄？答案是青河。", None),
        (f"คำถาม{thai}ในโลก", 2),
        (f"假设{mixed}呢", 3),
    ]
    texts, expected = zip(*cases)
    result = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert_rows(result.select("doc_id", "item_id"), list(enumerate(expected)))


def test_handles_null_duplicate_and_empty_inputs(spark):
    item = generate_text(random.Random(2), 20)
    clean = generate_text(random.Random(3), 20)
    items = benchmark(
        spark, [(9, item), (4, item), (5, None), (6, ""), (None, clean[:9])]
    )
    docs = documents(
        spark, [(1, item), (1, item), (1, clean), (None, item), (None, clean)]
    )
    result = find_contamination(docs, items).select("doc_id", "item_id")
    assert_rows(result, [(1, 4), (1, 4), (1, None), (None, 4), (None, None)])
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, clean), (None, clean)])
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5
