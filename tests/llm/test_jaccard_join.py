from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm import components, crowds, jaccard_join, parity_sketch
from cohortlab.llm.components import connected_components
from cohortlab.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from cohortlab.llm.parity_sketch import Similarity, compute_narrow_sketches
from cohortlab.operators.joins import BROADCAST_LIMIT_SETTING
from cohortlab.operators.ordering import TASK_ROWS_SETTING
from cohortlab.sources.small import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import assert_rows, settings


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    return set(zip(*(tokens[offset:] for offset in range(min(width, len(tokens))))))


def find_similar_pairs(texts: list, similarity: Similarity) -> list[tuple[int, int]]:
    sets = [shingle_set(text, similarity.width) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def find_component_roots(n_nodes: int, pairs: list[tuple]) -> list[int]:
    roots = list(range(n_nodes))
    while any(roots[i] != roots[j] for i, j in pairs):
        for i, j in pairs:
            roots[i] = roots[j] = min(roots[i], roots[j])
    return roots


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate text clusters by repeated small edits, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    footer = generate_text(rng, 25)
    for length in [1, 2, 4, 8, 15, 30, 33, 62, 66, 125, 250, 600] * 2:
        cluster = [
            (generate_text(rng, length) + rng.choice(["", f" {footer}"])).split()
        ]
        for _ in range(10):
            edited = list(rng.choice(cluster))
            start = rng.randint(0, len(edited))
            n_removed, n_added = (rng.randint(0, 1 + length // 8) for _ in range(2))
            edited[start : start + n_removed] = generate_text(rng, n_added).split()
            cluster.append(edited)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("spare_segments", [1, 64])
@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(), Similarity(1, 40)]
)
def test_similar_sets_always_share_a_join_key(monkeypatch, similarity, spare_segments):
    monkeypatch.setattr(parity_sketch, "_SPARE_SEGMENTS", spare_segments)
    texts = generate_near_duplicates(0)
    segments = similarity.segments(pa.array(texts))
    _, inverse, counts = np.unique(
        segments.keys, return_inverse=True, return_counts=True
    )
    join_keys = similarity.join_keys(segments, (counts * (counts > 1))[inverse])
    key_sets = [
        set(join_keys.values[start:end]) for start, end in pairwise(join_keys.offsets)
    ]
    assert all(
        key_sets[i] & key_sets[j] for i, j in find_similar_pairs(texts, similarity)
    )


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    texts = generate_near_duplicates(1)[:80]
    sketches = compute_narrow_sketches(Similarity().sets(pa.array(texts))).view(
        np.uint64
    )
    for (a, sketch_a), (b, sketch_b) in combinations(zip(texts, sketches), 2):
        diff_size = len(shingle_set(a, 5) ^ shingle_set(b, 5))
        assert (
            min(0.7 * diff_size - 2, 150)
            <= np.bitwise_count(sketch_a ^ sketch_b).sum()
            <= diff_size
        )


@pytest.mark.usefixtures("either_plan")
def test_components_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(2) + EDGE_CASE_TEXTS * 2
    texts.append("\n".join(texts[0].split()).replace("la", "LA"))
    pairs = find_similar_pairs(texts, Similarity())
    join = JaccardJoin.prepare(documents(spark, enumerate(texts)))
    sizes = [len(shingle_set(text, 5)) for text in texts]
    assert_rows(
        join.components().select("doc_id", "n_shingles", "component_id"),
        zip(range(len(texts)), sizes, find_component_roots(len(texts), pairs)),
    )
    degrees = Counter(node for pair in pairs for node in pair)
    assert_rows(
        join.link_counts().drop("class_id"),
        [(n, degrees[n]) for n in range(len(texts))],
    )


def test_deduplicates_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    original = generate_text(random.Random(3), 200).split()
    copies = [
        [*original[: n % 200], f"own{n}", *original[n % 200 + 1 :]] for n in range(2000)
    ]
    pair_counts = []
    original_verify = JaccardJoin._verify

    def spy_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate(map(" ".join, copies)))
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(pair_counts) < 10 * len(copies)


@pytest.mark.parametrize("few", [1, 10**6], ids=["all crowded", "none crowded"])
def test_finds_links_missed_by_hub_comparison(spark, monkeypatch, few):
    monkeypatch.setattr(crowds, "_FEW", few)
    texts = generate_near_duplicates(7)
    similarity = Similarity(3, 90)
    result = JaccardJoin.prepare(
        documents(spark, enumerate(texts)), similarity
    ).components()
    roots = find_component_roots(len(texts), find_similar_pairs(texts, similarity))
    assert_rows(result.select("doc_id", "component_id"), enumerate(roots))


def generate_edited_copies(
    n_copies: int, n_words: int, n_edits: int, choices: int = 10**9
) -> list[str]:
    """Generate copies of one text, replacing ``n_edits`` words in each from ``choices`` options."""
    rng = random.Random(n_copies)
    copies = [[f"w{position}" for position in range(n_words)] for _ in range(n_copies)]
    for copy in copies:
        for position in rng.sample(range(n_words), n_edits):
            copy[position] = f"own{rng.randrange(choices)}"
    return list(map(" ".join, copies))


def brute_force_roots(texts: list[str], similarity: Similarity) -> list[int]:
    """Return each text's component root, computing all pairwise overlaps as a matrix product."""
    sets = [shingle_set(text, similarity.width) for text in texts]
    vocab = {}
    shingle_ids = [
        [vocab.setdefault(shingle, len(vocab)) for shingle in shingles]
        for shingles in sets
    ]
    matrix = np.zeros((len(texts), len(vocab)), np.float32)
    for row, indices in zip(matrix, shingle_ids):
        row[indices] = 1
    sizes = matrix.sum(axis=1)
    recurring = matrix[:, matrix.sum(axis=0) > 1]
    overlaps = recurring @ recurring.T
    adjacency = 100 * overlaps >= similarity.percent * (
        sizes[:, None] + sizes - overlaps
    )
    return find_component_roots(len(texts), np.argwhere(np.triu(adjacency, 1)).tolist())


@pytest.fixture
def joined_rows(spark, monkeypatch):
    """Return a function that verifies components and counts candidate pairs before filtering."""
    counts = []
    original_tiled_join = jaccard_join.tiled_join
    original_hub_links = crowds._hub_links

    def spy_tiled_join(*args):
        pairs = original_tiled_join(*args)
        counts.append(pairs.count())
        return pairs

    def spy_hub_links(members, weight):
        counts.append(members.count())
        return original_hub_links(members, weight)

    def run(texts: list[str], similarity: Similarity) -> int:
        counts.clear()
        result = JaccardJoin.prepare(
            documents(spark, enumerate(texts)), similarity
        ).components()
        expected = enumerate(brute_force_roots(texts, similarity))
        assert_rows(result.select("doc_id", "component_id"), expected)
        return sum(counts)

    monkeypatch.setattr(jaccard_join, "tiled_join", spy_tiled_join)
    monkeypatch.setattr(crowds, "_hub_links", spy_hub_links)
    return run


@pytest.mark.parametrize(
    ("similarity", "n_words"), [(Similarity(), 60), (Similarity(3, 90), 80)]
)
def test_candidate_pairs_scale_linearly_for_copies_mostly_below_threshold(
    joined_rows, similarity, n_words
):
    n_pairs_small, n_pairs_large = (
        joined_rows(generate_edited_copies(n, n_words, 2), similarity)
        for n in (500, 2000)
    )
    assert n_pairs_large <= 6 * n_pairs_small
    assert n_pairs_large <= 10 * 2000


def test_near_duplicates_with_recurring_edits_are_split_repeatedly(joined_rows):
    assert (
        joined_rows(generate_edited_copies(1500, 100, 5, choices=1), Similarity())
        < 1500**2 / 10
    )


def test_hot_bucket_is_not_split_when_splitting_adds_pairs(spark, monkeypatch):
    rng = random.Random(9)
    similarity = Similarity(1, 80)
    texts = [
        " ".join(f"w{position}{rng.choice('ab')}" for position in range(18))
        for _ in range(120)
    ]
    decisions = []
    original_worth_splitting = crowds._worth_splitting

    def spy_worth_splitting(children):
        decisions.append(original_worth_splitting(children))
        return decisions[-1]

    monkeypatch.setattr(crowds, "_worth_splitting", spy_worth_splitting)
    with settings(spark, {BROADCAST_LIMIT_SETTING: -1}):
        result = JaccardJoin.prepare(
            documents(spark, enumerate(texts)), similarity
        ).components()
    roots = brute_force_roots(texts, similarity)
    assert len(set(roots)) < len(texts)
    assert_rows(result.select("doc_id", "component_id"), enumerate(roots))
    assert not decisions[0].where("not pays").isEmpty()


def test_deduplication_handles_null_and_duplicate_ids(spark):
    first, second = (generate_text(random.Random(seed), 100) for seed in (4, 5))
    expected = [(1, first), (None, first), (6, None), (7, None), (8, ""), (9, second)]
    docs = documents(
        spark, [*expected, (1, first), (2, first), (3, f"{first} more"), (10, second)]
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_duplicate_rows_are_sketched_and_joined_once(spark):
    text = generate_text(random.Random(8), 100)
    join = JaccardJoin.prepare(documents(spark, [(1, text), (2, f"{text} more")] * 500))
    assert join.candidates.count() == 2
    assert_rows(join.links(), [(1, 2, 96, 97)])
    assert_rows(
        join.components().select("doc_id", "component_id"), [(1, 1), (2, 1)] * 500
    )


def test_connected_components_when_edges_exceed_task_row_limit(spark):
    nodes = random.Random(6).sample(range(400), 400)
    pairs = [
        *pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[201:350]),
        (5, 5),
    ]
    with settings(spark, {TASK_ROWS_SETTING: 40}):
        result = connected_components(
            create_small_df(spark, pairs, "a bigint, b bigint").repartition(8)
        )
    roots = enumerate(find_component_roots(400, pairs))
    assert_rows(result, [(node, root) for node, root in roots if node != root])


def test_small_graph_is_not_coalesced_into_one_task(spark, monkeypatch):
    calls = []
    original_move = components._move_to_smallest

    def spy_move(stars):
        calls.append(stars)
        return original_move(stars)

    monkeypatch.setattr(components, "_move_to_smallest", spy_move)
    chain = create_small_df(
        spark, list(pairwise(range(40))), "a bigint, b bigint"
    ).repartition(4, "a")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2**20}):
        result = connected_components(chain)
    assert_rows(result, [(node, 0) for node in range(1, 40)])
    assert calls
