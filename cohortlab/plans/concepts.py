"""Concept learning and hypothesis evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs.concepts import choose_next_examples, learn_concepts
from cohortlab.operators import hypotheses, version_space
from cohortlab.sources.scratch import materialize, scratch_path
from cohortlab.sources.tables import load_table, table_path


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "concept_examples")


def _load_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hypotheses")


def _learner(spark: SparkSession, data_dir: str) -> version_space.ConceptLearner:
    return version_space.ConceptLearner(
        load_table(spark, data_dir, "attribute_domains")
    )


def candidate_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each concept's final boundaries, processing its examples in order."""
    examples_path = table_path(data_dir, "concept_examples")
    domains_path = table_path(data_dir, "attribute_domains")
    return learn_concepts(
        spark, examples_path, domains_path, scratch_path(spark, "concepts")
    )


def specific_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the most specific hypothesis covering all positive examples of each concept."""
    labelled = version_space.filter_labelled_examples(_load_examples(spark, data_dir))
    return version_space.compute_specific_boundaries(labelled).select(
        "concept_id",
        version_space.format_specific_boundary().alias("hypothesis"),
        "n_positives",
    )


def version_space_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each concept's boundaries independently of example order."""
    concepts = _learner(spark, data_dir).learn(
        _load_examples(spark, data_dir), in_order=False
    )
    return version_space.boundaries(concepts)


def version_space_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries after each example, showing when they converge or collapse."""
    trace = _learner(spark, data_dir).trace(_load_examples(spark, data_dir))
    return trace.steps.select("seq", "boundary", "hypothesis", "concept_id", "step")


def version_space_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled example using the learned boundaries."""
    learner = _learner(spark, data_dir)
    examples = _load_examples(spark, data_dir)
    return learner.classify(
        examples, materialize(learner.learn(examples, in_order=False))
    )


def next_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example selection job and return the next example to label for each concept."""
    examples_path = table_path(data_dir, "concept_examples")
    domains_path = table_path(data_dir, "attribute_domains")
    return choose_next_examples(
        spark, examples_path, domains_path, scratch_path(spark, "next")
    ).drop("attrs")


def concept_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative examples that no hypothesis can separate from their concept's positives."""
    return version_space.find_conflicts(_load_examples(spark, data_dir))


def hypothesis_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative examples covered by each hypothesis."""
    return hypotheses.compute_coverage(
        _load_hypotheses(spark, data_dir), _load_examples(spark, data_dir)
    )


def generality_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hypotheses in which one subsumes the other."""
    return hypotheses.find_generality_pairs(_load_hypotheses(spark, data_dir))


def retain_covering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hypotheses that cover every positive example."""
    covering = hypotheses.retain_covering(
        _load_hypotheses(spark, data_dir), _load_examples(spark, data_dir)
    )
    return hypotheses.format_hypotheses(covering)


def specialize_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimally specialize the hypotheses to exclude every negative example."""
    specialized = hypotheses.specialize_general(
        _load_hypotheses(spark, data_dir),
        _load_examples(spark, data_dir),
        _learner(spark, data_dir),
    )
    return hypotheses.format_hypotheses(specialized)


def prune_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop hypotheses that are subsumed by a strictly more general one."""
    return hypotheses.format_hypotheses(
        hypotheses.prune_general(_load_hypotheses(spark, data_dir))
    )
