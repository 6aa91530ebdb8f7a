"""Evaluation, generality ordering and specialization of user-supplied concept hypotheses.

Rules are never compared pairwise with examples or with each other. At most one rule of a given
shape (the bitmask of its constrained attributes) can cover a row, so each row generates that
candidate for every shape used in its concept, and matching becomes an equi-join. The cost scales
with the row count, even if the data is skewed towards one concept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    struct,
    when,
)

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.functions.rules import STANDARD_SPACE, RuleSpace, format_rule
from cohortlab.operators.joins import lookup_join, tiled_join
from cohortlab.operators.version_space import (
    ConceptLearner,
    filter_labelled_examples,
    compute_specific_boundaries,
)
from cohortlab.sources.scratch import materialize

_RULE_KEY = ["concept_id", "attrs"]


def filter_valid_hypotheses(
    hypotheses: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Keep hypotheses that have a value or marker at every position."""
    return hypotheses.where(space.is_rule())


def _join_to_hypotheses(
    hypotheses: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    return lookup_join(
        hypotheses, materialize(lookup_df), on, how, row_id=["hypothesis_id"]
    )


def _with_shape_and_digests(df: DataFrame, space: RuleSpace) -> DataFrame:
    """Add ``own_shape``, the shape of ``attrs``, and ``digests``, a 6-bit hash of each value."""
    digests = space.each("hash(get(attrs, {i}), {i}) & 63")
    metadata = struct(space.shape("attrs").alias("own_shape"), digests.alias("digests"))
    return df.withColumn("about", with_pushdown_barrier(metadata)).select(
        *df.columns, "about.*"
    )


def _bloom_signature(shape_col: str, space: RuleSpace) -> Column:
    """Return a 64-bit mask with one bit set, derived from the digests ``shape_col`` selects."""
    digest_sum_sql = " + ".join(
        f"bit_get({shape_col}, {i}) * digests[{i}]" for i in range(space.width)
    )
    return expr(f"shiftleft(1L, ({digest_sum_sql}) & 63)")


def _with_candidate_rules(
    df: DataFrame, hypotheses: DataFrame, space: RuleSpace, row_id: list[str]
) -> DataFrame:
    """Pair each row with every ``candidate`` rule that covers it and may be in ``hypotheses``.

    The signatures of each shape's rules form a 64-bit Bloom filter. It has no false negatives and
    drops most non-matching candidates before the shuffle.
    """
    bloom_filters = (
        _with_shape_and_digests(hypotheses, space)
        .groupBy("concept_id", col("own_shape").alias("shape"))
        .agg(bit_or(_bloom_signature("own_shape", space)).alias("signatures"))
        .groupBy("concept_id")
        .agg(collect_list(struct("shape", "signatures")).alias("shapes"))
    )
    return (
        lookup_join(
            _with_shape_and_digests(df, space),
            materialize(bloom_filters),
            ["concept_id"],
            "inner",
            row_id,
        )
        .select("*", inline("shapes"))
        .where("(shape & own_shape) = shape")
        .where(_bloom_signature("shape", space).bitwiseAND(col("signatures")) != 0)
        .select(*df.columns, space.restrict("attrs", "shape").alias("candidate"))
    )


def _count_covered_examples(
    labelled: DataFrame, hypotheses: DataFrame, space: RuleSpace
) -> DataFrame:
    """Count the positive and negative examples each rule covers, omitting rules that cover none."""
    profiles = labelled.groupBy(*_RULE_KEY).agg(
        expr("count_if(is_positive) as positives"),
        expr("count_if(not is_positive) as negatives"),
    )
    return (
        _with_candidate_rules(profiles, hypotheses, space, row_id=_RULE_KEY)
        .groupBy("concept_id", col("candidate").alias("attrs"))
        .agg(
            F.sum("positives").alias("positives_covered"),
            F.sum("negatives").alias("negatives_covered"),
        )
    )


def compute_coverage(
    hypotheses: DataFrame, examples: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Compute each hypothesis's coverage of its concept's examples and whether it is consistent."""
    valid_hypotheses = filter_valid_hypotheses(hypotheses, space)
    labelled = filter_labelled_examples(examples, space)
    positive_counts = labelled.groupBy("concept_id").agg(
        count_if("is_positive").alias("positives")
    )
    coverage = _join_to_hypotheses(
        valid_hypotheses,
        _count_covered_examples(labelled, valid_hypotheses, space),
        _RULE_KEY,
    )
    return (
        _join_to_hypotheses(coverage, positive_counts, ["concept_id"])
        .fillna(0, ["positives", "positives_covered", "negatives_covered"])
        .selectExpr(
            "hypothesis_id",
            "concept_id",
            "positives_covered",
            "positives - positives_covered as positives_missed",
            "negatives_covered",
            "positives = positives_covered and negatives_covered = 0 as is_consistent",
        )
    )


def retain_covering(
    hypotheses: DataFrame, examples: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Keep hypotheses that cover all their concept's positives, i.e. its specific boundary S."""
    positives = filter_labelled_examples(examples, space).where("is_positive")
    boundaries = compute_specific_boundaries(positives, space).select(
        "concept_id", "specific"
    )
    joined_df = _join_to_hypotheses(
        filter_valid_hypotheses(hypotheses, space), boundaries, ["concept_id"]
    )
    covers_positives = col("specific").isNull() | (
        space.objections("attrs", "specific") == 0
    )
    return joined_df.where(covers_positives).select(*hypotheses.columns)


def find_generality_pairs(
    hypotheses: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Find hypothesis pairs within a concept where the first is at least as general as the second.

    Duplicates of a rule all pair with one another, so a tiled join is used to handle the skew.
    """
    valid_hypotheses = filter_valid_hypotheses(hypotheses, space)
    specific_df = _with_candidate_rules(
        valid_hypotheses, valid_hypotheses, space, row_id=["hypothesis_id"]
    ).selectExpr(
        "hypothesis_id as specific_id",
        "concept_id",
        "candidate <> attrs as is_strict",
        "candidate as attrs",
    )
    general_df = valid_hypotheses.withColumnRenamed("hypothesis_id", "general_id")
    pairs = tiled_join(
        general_df, materialize(specific_df), _RULE_KEY, "general_id", "specific_id"
    )
    return pairs.select("general_id", "specific_id", "concept_id", "is_strict")


def prune_general(
    hypotheses: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Keep hypotheses that have no strictly more general hypothesis in their concept."""
    valid_hypotheses = filter_valid_hypotheses(hypotheses, space)
    rules = materialize(valid_hypotheses.select(*_RULE_KEY).distinct())
    generalizations = _with_candidate_rules(
        rules, rules, space, row_id=_RULE_KEY
    ).where("candidate <> attrs")
    existing_rules = rules.withColumnRenamed("attrs", "candidate")
    subsumed = lookup_join(
        generalizations,
        existing_rules,
        ["concept_id", "candidate"],
        "left_semi",
        row_id=_RULE_KEY,
    )
    most_general = _join_to_hypotheses(
        valid_hypotheses, subsumed.select(*_RULE_KEY).distinct(), _RULE_KEY, "left_anti"
    )
    return most_general.select(*hypotheses.columns)


def specialize_general(
    hypotheses: DataFrame, examples: DataFrame, learner: ConceptLearner
) -> DataFrame:
    """Replace each hypothesis that covers a negative with its minimal consistent specializations.

    ``n_added`` counts the attribute constraints added. Hypotheses that cover no negative are left
    unchanged. Those that cannot be made consistent, e.g. because they miss a positive, are dropped.
    """
    space = learner.space
    valid_hypotheses = filter_valid_hypotheses(hypotheses, space)
    labelled = filter_labelled_examples(examples, space)
    negative_coverage = _count_covered_examples(
        labelled.where("not is_positive"), valid_hypotheses, space
    )
    boundaries = compute_specific_boundaries(
        labelled.where("is_positive"), space
    ).select("concept_id", "specific")
    concepts = learner.with_evidence(boundaries, labelled)
    joined_df = _join_to_hypotheses(
        _join_to_hypotheses(valid_hypotheses, negative_coverage, _RULE_KEY),
        concepts,
        ["concept_id"],
    )

    covers_no_negatives = col("negatives_covered").isNull()
    can_specialize = col("specific").isNotNull() & (
        space.objections("attrs", "specific") == 0
    )
    original_shapes = array("own_shape")
    specialized_shapes = learner.narrowed(
        original_shapes, allowed=expr("declared | own_shape")
    )
    shapes = when(covers_no_negatives, original_shapes).when(
        can_specialize, specialized_shapes
    )
    source_attrs = when(covers_no_negatives, col("attrs")).otherwise(col("specific"))
    return (
        joined_df.withColumns(
            {"own_shape": space.shape("attrs"), "source": source_attrs}
        )
        .withColumn("shape", explode(shapes))
        .select(
            "hypothesis_id",
            space.restrict("source", "shape").alias("attrs"),
            "concept_id",
            expr("bit_count(shape - own_shape) as n_added"),
        )
    )


def format_hypotheses(hypotheses: DataFrame) -> DataFrame:
    """Replace ``attrs`` with a formatted string column named ``hypothesis``."""
    formatted_df = hypotheses.withColumn("attrs", format_rule("attrs"))
    return formatted_df.withColumnRenamed("attrs", "hypothesis")
