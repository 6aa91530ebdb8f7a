"""Compute version spaces (Mitchell, 1982) for many concepts at once from aggregated examples.

The specific boundary S holds the attribute values common to all positive examples. Each member of
the general boundary G keeps a subset of those values, so it is fully described by its shape: the
bitmask of positions it constrains. A negative example is represented by its mismatch mask: the
positions at which it violates S. Examples are reduced to at most one entry per mask before the rule
search, regardless of how many a concept has.

A learned concept is a row ``(concept_id, specific, general)``, where ``specific`` is S (null if
there are no positive examples) and ``general`` holds the shapes of the members of G.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    expr,
    get,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from cohortlab.functions.barrier import with_pushdown_barrier
from cohortlab.functions.rules import (
    ANY,
    NONE,
    SEPARATOR,
    STANDARD_SPACE,
    RuleSpace,
    format_rule,
)
from cohortlab.operators.encoding import CodeBook
from cohortlab.operators.joins import lookup_join
from cohortlab.operators.ordering import with_row_number
from cohortlab.sources.scratch import materialize

CONCEPT_SCHEMA = "concept_id bigint, specific array<string>, general array<int>"


def filter_valid_examples(
    examples: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Return valid examples with an ``is_positive`` column (null for unlabelled examples)."""
    is_positive = (col("label") == space.positive_label).alias("is_positive")
    valid_examples = examples.where(space.is_example())
    return valid_examples.select("seq", "concept_id", "attrs", is_positive)


def filter_labelled_examples(
    examples: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Return the valid examples that have a label."""
    return filter_valid_examples(examples.where("label is not null"), space)


def find_invalid_examples(
    examples: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Return malformed examples with a rejection ``reason`` column."""
    return examples.where(~space.is_example()).withColumn(
        "reason", space.example_defect()
    )


def compute_specific_boundaries(
    labelled: DataFrame, space: RuleSpace = STANDARD_SPACE
) -> DataFrame:
    """Compute ``specific`` (S), ``n_positives`` and ``opens_positive`` for each concept.

    ``opens_positive`` is true if the concept's first example is positive.
    """
    value_sql = "if(is_positive, get(attrs, {i}), null)"
    common_values = space.each(
        f"if(min({value_sql}) = max({value_sql}), min({value_sql}), '{ANY}')"
    )
    n_positives = count_if("is_positive")
    return labelled.groupBy("concept_id").agg(
        when(n_positives > 0, common_values).alias("specific"),
        n_positives.alias("n_positives"),
        min_by("is_positive", "seq").alias("opens_positive"),
    )


def format_specific_boundary(space: RuleSpace = STANDARD_SPACE) -> Column:
    """Format ``specific`` as a string, with the ``NONE`` symbol at every position if it is null."""
    empty_rule = SEPARATOR.join([NONE] * space.width)
    return when(col("specific").isNull(), empty_rule).otherwise(format_rule("specific"))


def boundaries(concepts: DataFrame, space: RuleSpace = STANDARD_SPACE) -> DataFrame:
    """Explode each learned concept into one ``boundary`` row for S and one per member of G."""
    passthrough_cols = [
        name for name in concepts.columns if name not in ("specific", "general")
    ]
    members = concepts.selectExpr(
        "*", "explode(concat(array(int(null)), general)) as shape"
    )
    is_specific = col("shape").isNull()
    general_text = format_rule(space.restrict("specific", "shape"))
    return members.select(
        *passthrough_cols,
        when(is_specific, "S").otherwise("G").alias("boundary"),
        when(is_specific, format_specific_boundary(space))
        .otherwise(general_text)
        .alias("hypothesis"),
    )


def find_conflicts(examples: DataFrame, space: RuleSpace = STANDARD_SPACE) -> DataFrame:
    """Return the negative examples covered by S.

    ``twin_seq`` identifies the first positive example with identical attributes, if any.
    """
    labelled = filter_labelled_examples(examples, space)
    positives = labelled.where("is_positive")
    rules = materialize(
        compute_specific_boundaries(positives, space).select("concept_id", "specific")
    )
    negatives = _join_concepts(labelled.where("not is_positive"), rules)
    conflicts = materialize(
        negatives.where(space.objections("specific", "attrs") == 0).drop("specific")
    )

    join_keys = ["concept_id", "attrs"]
    matches = lookup_join(
        positives,
        conflicts.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        ["seq"],
    )
    first_matches = materialize(
        matches.groupBy(*join_keys).agg(F.min("seq").alias("twin_seq"))
    )
    return lookup_join(conflicts, first_matches, join_keys, "left", ["seq"]).select(
        "seq", "concept_id", "twin_seq"
    )


def _join_concepts(
    examples: DataFrame, concepts: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(examples, concepts, ["concept_id"], how, row_id=["seq"])


class BoundaryTrace(NamedTuple):
    """Boundaries after each example (with ``seq`` and 1-based ``step``) and the final boundaries."""

    steps: DataFrame
    final: DataFrame


class ConceptLearner:
    """Learns version space boundaries, restricting G to values declared in ``domains``."""

    def __init__(self, domains: DataFrame, space: RuleSpace = STANDARD_SPACE):
        self.space = space
        entries = domains.selectExpr(
            "concat('attribute_', attr_pos) as column_name",
            "attr_value as category",
            "0 as code",
        )
        self._declared = CodeBook(entries)

    def learn(self, examples: DataFrame, in_order: bool = True) -> DataFrame:
        """Learn the boundaries of each concept that has a valid labelled example.

        With ``in_order``, G stays empty for a concept whose first example is negative, since there
        is no positive example yet to guide specialization. Otherwise the result is independent of
        example order.
        """
        labelled = filter_labelled_examples(examples, self.space)
        concepts = self.with_evidence(
            compute_specific_boundaries(labelled, self.space), labelled
        )
        return self._learned(
            concepts, "opens_positive" if in_order else "n_positives > 0"
        )

    def conclude(self, concepts: DataFrame) -> DataFrame:
        """Derive in-order boundaries from ``specific``, ``opens_positive`` and ``evidence``."""
        return self._learned(
            self._with_declared(concepts, "specific"), "opens_positive"
        )

    def with_evidence(self, concepts: DataFrame, labelled: DataFrame) -> DataFrame:
        """Add ``declared`` and ``evidence`` (the negatives' distinct mismatch masks against S)."""
        concepts = materialize(concepts)
        rules = concepts.where("specific is not null").select("concept_id", "specific")
        masks = sort_array(collect_set(self.space.objections("specific", "attrs")))
        evidence = (
            _join_concepts(labelled.where("not is_positive"), rules)
            .groupBy("concept_id")
            .agg(masks.alias("evidence"))
        )
        return self._with_declared(concepts, "specific").join(
            evidence, "concept_id", "left"
        )

    def narrowed(self, shapes: Column, allowed: Column) -> Column:
        """Minimally specialize ``shapes`` to intersect every ``evidence`` mask within ``allowed``."""
        return aggregate(
            coalesce("evidence", array()),
            shapes.cast("array<int>"),
            lambda acc, mask: self.space.exclude(acc, mask.bitwiseAND(allowed)),
        )

    def classify(self, examples: DataFrame, concepts: DataFrame) -> DataFrame:
        """Predict a ``verdict`` for each valid unlabelled example.

        ``concepts`` should be a materialized DataFrame of learned concepts.
        """
        unlabelled = filter_valid_examples(examples.where("label is null"), self.space)
        joined = _join_concepts(unlabelled, concepts, "left").withColumn(
            "objections", self.space.objections("specific", "attrs")
        )
        prediction = (
            when(expr("general is null or size(general) = 0"), "No Model")
            .when(expr("objections = 0"), "Yes")
            .when(expr("forall(general, shape -> (shape & objections) <> 0)"), "No")
            .otherwise("Undecided")
        )
        return joined.select("seq", "concept_id", prediction.alias("verdict"))

    def most_disputed(self, examples: DataFrame) -> DataFrame:
        """Select the unlabelled example per concept that eliminates most rules in the worst case.

        ``n_candidates`` counts the rules over declared values that are consistent with the labelled
        examples, regardless of order; a concept with no positives has no candidates. The selected
        example is covered by closest to half of them (``n_covering``), with ties broken by lowest
        ``seq``. Concepts whose candidates agree on every example are omitted. Examples with the same
        mismatch mask split the candidates identically, so only the first per mask is scored.
        """
        concepts = materialize(
            self._candidates(filter_labelled_examples(examples, self.space))
        )
        unlabelled = filter_valid_examples(examples.where("label is null"), self.space)
        first_per_mask = (
            _join_concepts(unlabelled, concepts.drop("candidates"))
            .groupBy(
                "concept_id", self.space.objections("specific", "attrs").alias("mask")
            )
            .agg(F.min("seq").alias("seq"))
        )
        n_covering = expr(
            "bigint(size(filter(candidates, shape -> (shape & mask) = 0)))"
        )
        coverage = first_per_mask.join(concepts, "concept_id").select(
            "concept_id",
            "seq",
            expr("bigint(size(candidates)) as n_candidates"),
            with_pushdown_barrier(n_covering).alias("n_covering"),
        )
        sort_key = (
            "struct(abs(2 * n_covering - n_candidates), seq, n_candidates, n_covering)"
        )
        ambiguous = coverage.where("0 < n_covering and n_covering < n_candidates")
        best = ambiguous.groupBy("concept_id").agg(expr(f"min({sort_key}) as best"))
        return best.select(
            "concept_id", "best.seq", "best.n_candidates", "best.n_covering"
        )

    def trace(self, examples: DataFrame) -> BoundaryTrace:
        """Learn in ``seq`` order and return the intermediate and final boundaries."""
        labelled = filter_labelled_examples(examples, self.space)
        histories = materialize(self._histories(labelled))
        steps = with_row_number(
            labelled.select("concept_id", "seq"), "step", ["concept_id"], ["seq"]
        )
        states_as_of_seq = "filter(history, state -> state.since <= seq)"
        return BoundaryTrace(
            steps=self._last_state(
                _join_concepts(steps, histories), states_as_of_seq, *steps.columns
            ),
            final=self._last_state(histories, "history", "concept_id"),
        )

    def _candidates(self, labelled: DataFrame) -> DataFrame:
        """Return concepts with multiple consistent rules, listing their shapes in ``candidates``."""
        rules = compute_specific_boundaries(labelled.where("is_positive"), self.space)
        concepts = self.with_evidence(rules.select("concept_id", "specific"), labelled)
        allowed_mask = col("declared").bitwiseAND(self.space.shape("specific"))
        excludes_negatives = (
            "forall(coalesce(evidence, array()), mask -> (shape & mask) <> 0)"
        )
        shapes_sql = f"filter(sequence(0, free), shape -> (shape & free) = shape and {excludes_negatives})"
        candidates = concepts.withColumn(
            "free", with_pushdown_barrier(allowed_mask)
        ).select(
            "concept_id",
            "specific",
            with_pushdown_barrier(expr(shapes_sql)).alias("candidates"),
        )
        return candidates.where("size(candidates) > 1")

    def _last_state(
        self, df: DataFrame, states_sql: str, *passthrough_cols: str
    ) -> DataFrame:
        """Return the boundaries from the last element of each row's ``states_sql`` array."""
        specific = when(
            col("fixed").isNotNull(), self.space.restrict("anchor", "fixed")
        )
        latest = df.selectExpr(
            *passthrough_cols, "anchor", f"inline(slice({states_sql}, -1, 1))"
        )
        return boundaries(
            latest.select(*passthrough_cols, specific.alias("specific"), "general"),
            self.space,
        )

    def _histories(self, labelled: DataFrame) -> DataFrame:
        """Build each concept's boundary ``history``, with its first positive example as ``anchor``.

        Mismatch masks are computed against the anchor, and only the first example per label and
        mask can change the boundaries. In each state, ``since`` is the ``seq`` at which it takes
        effect and ``fixed`` is the shape of S.
        """
        anchors = materialize(
            labelled.groupBy("concept_id").agg(
                expr("min_by(attrs, if(is_positive, seq, null)) as anchor"),
                min_by("is_positive", "seq").alias("opens_positive"),
            )
        )
        first_occurrences = (
            _join_concepts(labelled, anchors.select("concept_id", "anchor"))
            .withColumn("mask", self.space.objections("anchor", "attrs"))
            .groupBy("concept_id", "is_positive", "mask")
            .agg(F.min("seq").alias("since"))
            .groupBy("concept_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(since, is_positive, mask))) as novelties"
                )
            )
        )
        initial_history = expr(
            "array(struct(novelties[0].since, null, if(opens_positive, array(0), array())))"
        ).cast("array<struct<since: bigint, fixed: int, general: array<int>>>")
        history = aggregate("novelties", initial_history, self._extended).alias(
            "history"
        )
        concepts = self._with_declared(anchors, "anchor").join(
            first_occurrences, "concept_id"
        )
        return concepts.select("concept_id", "anchor", history)

    def _extended(self, history: Column, example: Column) -> Column:
        """Append a new state to ``history`` if ``example`` changes the boundaries."""
        last_state = element_at(history, -1)
        mask = example["mask"]
        is_positive = example["is_positive"]
        fixed = last_state["fixed"]
        general = last_state["general"]
        new_fixed = coalesce(fixed, lit(self.space.all_positions)).bitwiseAND(
            bitwise_not(mask)
        )
        covering = F.filter(general, lambda shape: shape.bitwiseAND(mask) == 0)
        specialized = self.space.exclude(
            general, mask.bitwiseAND(fixed).bitwiseAND(col("declared"))
        )
        new_state = struct(
            example["since"].alias("since"),
            when(is_positive, new_fixed).otherwise(fixed).alias("fixed"),
            when(is_positive, covering).otherwise(specialized).alias("general"),
        )
        has_changed = when(is_positive, ~new_fixed.eqNullSafe(fixed)).otherwise(
            size(covering) > 0
        )
        return when(has_changed, concat(history, array(new_state))).otherwise(history)

    def _with_declared(self, concepts: DataFrame, rule_col: str) -> DataFrame:
        """Add ``declared``, the bitmask of positions at which ``rule_col`` has a declared value."""
        values = {
            f"attribute_{i + 1}": get(rule_col, i) for i in range(self.space.width)
        }
        encoded = self._declared.encode(concepts, values, row_id=["concept_id"])
        bit_exprs = (
            f"if({name}_code is null, 0, {1 << i})" for i, name in enumerate(values)
        )
        return encoded.selectExpr(
            *concepts.columns, f"{' + '.join(bit_exprs)} as declared"
        )

    def _learned(self, concepts: DataFrame, is_learnable_sql: str) -> DataFrame:
        general = self.narrowed(
            expr(f"if({is_learnable_sql}, array(0), array())"), col("declared")
        )
        return concepts.select("concept_id", "specific", general.alias("general"))
