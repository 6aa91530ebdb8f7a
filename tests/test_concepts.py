from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlab.functions.rules import RuleSpace
from cohortlab.jobs.concepts import choose_next_examples, learn_concepts
from cohortlab.operators import encoding, hypotheses
from cohortlab.operators.joins import BROADCAST_LIMIT_SETTING
from cohortlab.operators.version_space import ConceptLearner, boundaries
from tests.support import assert_rows, create_df, settings, write_rows

# Five job applicants, labelled by whether they suit the position.
APPLICANTS = [
    ("Technical Senior Excellent Good Urban", "Yes"),
    ("Technical Junior Excellent Good Urban", "Yes"),
    ("Non-Technical Junior Average Poor Rural", "No"),
    ("Technical Senior Average Good Rural", "No"),
    ("Technical Senior Excellent Good Rural", "Yes"),
]

SMALL_RULE_SPACE = RuleSpace(width=4)
ATTRIBUTE_DOMAINS = [(position, value) for position in range(1, 5) for value in "ab"]
ALL_RULES = ["".join(rule) for rule in product("?abc", repeat=4)]


def covers(rule: str, values: str) -> bool:
    return all(constraint in ("?", value) for constraint, value in zip(rule, values))


def brute_force_specializations(
    initial_rule: str, examples: list[tuple[str, bool]]
) -> list[str]:
    """Find the most general consistent specializations of ``initial_rule`` by exhaustive search."""
    consistent = [
        rule
        for rule in ALL_RULES
        if all(
            old == new or (old == "?" and new in "ab")
            for old, new in zip(initial_rule, rule)
        )
        and all(covers(rule, values) == positive for values, positive in examples)
    ]
    return [
        rule
        for rule in consistent
        if sum(covers(other, rule) for other in consistent) == 1
    ]


def boundary_rows(
    examples: list[tuple[str, bool]], viable: bool
) -> list[tuple[str, str]]:
    columns = list(zip(*(values for values, positive in examples if positive)))
    specific = [
        column[0] if len(set(column)) == 1 else "?" for column in columns
    ] or "ΦΦΦΦ"
    general = brute_force_specializations("????", examples) if viable else []
    return [("S", "|".join(specific)), *(("G", "|".join(rule)) for rule in general)]


@pytest.fixture(scope="module")
def concepts() -> list[list[tuple[str, bool]]]:
    rng = random.Random(3)

    def generate_concept():
        target = "".join(rng.choices("???aac", k=4))
        samples = ["".join(rng.choices("aaabc", k=4)) for _ in range(rng.randint(1, 9))]
        return [
            (values, covers(target, values) != (rng.random() < 0.05))
            for values in samples
        ]

    return [generate_concept() for _ in range(150)]


@pytest.fixture(scope="module")
def examples(spark, concepts):
    rows = [
        (
            step * 1000 + concept_id,
            concept_id,
            list(values),
            "Yes" if positive else "No",
        )
        for concept_id, concept in enumerate(concepts)
        for step, (values, positive) in enumerate(concept)
    ]
    return create_df(spark, "concept_examples", rows)


def make_small_learner(spark):
    return ConceptLearner(
        create_df(spark, "attribute_domains", ATTRIBUTE_DOMAINS), SMALL_RULE_SPACE
    )


def test_learn_concepts_matches_hand_computed_example(spark, tmp_path):
    rows = [
        (seq, 1, attrs.split(), label) for seq, (attrs, label) in enumerate(APPLICANTS)
    ]
    domains = {pair for _, _, attrs, _ in rows for pair in enumerate(attrs, 1)}
    malformed = [(8, 1, ["?"] * 5, "Yes"), (9, 1, ["Technical"], "No")]
    result_df = learn_concepts(
        spark,
        write_rows(tmp_path / "examples", "concept_examples", rows + malformed),
        write_rows(tmp_path / "domains", "attribute_domains", domains),
        str(tmp_path),
        attributes=5,
    )
    assert_rows(
        result_df,
        [(1, "S", "Technical|?|Excellent|Good|?"), (1, "G", "?|?|Excellent|?|?")],
    )

    trace = (
        spark.read.parquet(str(tmp_path / "trace")).where("boundary = 'G'").collect()
    )
    constraints = [
        {row.hypothesis.strip("?|") for row in trace if row.step == n}
        for n in range(1, 6)
    ]
    expected_step_3 = {"Technical", "Excellent", "Good", "Urban"}
    assert constraints == [
        {""},
        {""},
        expected_step_3,
        {"Excellent", "Urban"},
        {"Excellent"},
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("seq", "reason"),
        [(8, "'?' and 'Φ' are not values"), (9, "not exactly 5 attributes")],
    )


def test_next_example_halves_version_space(spark, tmp_path):
    # Six hypotheses remain: the generalizations of "aaa?" that constrain attribute 1 or 2.
    labelled = [("aaac", "Yes"), ("bbac", "No")]
    unlabelled = ["aaab", "abbc", "aabc", "aaba", "bbbb", "aa?a"]
    all_examples = [*labelled, *((attrs, None) for attrs in unlabelled)]
    rows = [
        (seq, 1, list(attrs), label) for seq, (attrs, label) in enumerate(all_examples)
    ]
    rows += [(20, 2, list("aaaa"), "No"), (21, 2, list("abab"), None)]
    examples_path = write_rows(tmp_path / "examples", "concept_examples", rows)
    domains_path = write_rows(
        tmp_path / "domains", "attribute_domains", ATTRIBUTE_DOMAINS
    )
    choose_next_examples(
        spark, examples_path, domains_path, str(tmp_path), attributes=4
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "to_label")), [(1, 4, 6, 3, list("aabc"))]
    )


def test_trace_matches_brute_force_at_each_step(spark, concepts, examples):
    expected = [
        (concept_id, step, *row)
        for concept_id, concept in enumerate(concepts)
        for step in range(1, len(concept) + 1)
        for row in boundary_rows(concept[:step], viable=concept[0][1])
    ]
    assert_rows(make_small_learner(spark).trace(examples).steps.drop("seq"), expected)


@pytest.mark.parametrize("inline_domains", [0, 256])
def test_unordered_learning_matches_brute_force(
    spark, concepts, examples, monkeypatch, inline_domains
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CODES", inline_domains)
    expected = [
        (concept_id, *row)
        for concept_id, concept in enumerate(concepts)
        for row in boundary_rows(
            concept, viable=any(positive for _, positive in concept)
        )
    ]
    assert_rows(
        boundaries(
            make_small_learner(spark).learn(examples, in_order=False), SMALL_RULE_SPACE
        ),
        expected,
    )


def test_specialize_general_matches_brute_force(spark, concepts, examples):
    initial_rules = ["????", "a???", "c???", "??c?", "?b?a"]
    cases = list(enumerate(product(range(len(concepts)), initial_rules)))
    expected = []
    for key, (concept_id, rule) in cases:
        concept = concepts[concept_id]
        if not any(
            covers(rule, values) for values, positive in concept if not positive
        ):
            rules = [rule]
        else:
            rules = (
                brute_force_specializations(rule, concept)
                if any(p for _, p in concept)
                else []
            )
        expected += [
            (key, "|".join(r), concept_id, rule.count("?") - r.count("?"))
            for r in rules
        ]
    rules_df = create_df(
        spark, "hypotheses", [(key, c, list(rule)) for key, (c, rule) in cases]
    )
    specialized_df = hypotheses.specialize_general(
        rules_df, examples, make_small_learner(spark)
    )
    assert_rows(hypotheses.format_hypotheses(specialized_df), expected)


def test_values_containing_separator_do_not_collide(spark):
    rules = [(1, 1, ["a|b", "c"]), (2, 1, ["a", "b|c"])]
    pairs_df = hypotheses.find_generality_pairs(
        create_df(spark, "hypotheses", rules), RuleSpace(width=2)
    )
    assert_rows(pairs_df, [(1, 1, 1, False), (2, 2, 1, False)])


def test_rule_space_rejects_too_many_attributes():
    with pytest.raises(ValueError, match="attributes"):
        RuleSpace(width=40)


def test_generality_pairs_spread_hot_key_across_partitions(spark):
    duplicates_df = create_df(
        spark, "hypotheses", [(key, 1, ["?"] * 8) for key in range(3000)]
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: 100_000}):
        pairs_df = hypotheses.find_generality_pairs(duplicates_df)
        partition_sizes = [
            n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000**2
    assert max(partition_sizes) < 3000**2 / 4
