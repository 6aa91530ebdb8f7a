"""Concept learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.rules import STANDARD_SPACE, RuleSpace
from cohortlab.operators.version_space import ConceptLearner, find_invalid_examples
from cohortlab.sources.outputs import OutputFolder
from cohortlab.sources.scratch import scratch_scope
from cohortlab.sources.tables import read_table


def learn_concepts(
    spark: SparkSession,
    examples: str,
    domains: str,
    output: str,
    attributes: int = STANDARD_SPACE.width,
    positive_label: str = STANDARD_SPACE.positive_label,
) -> DataFrame:
    """Learn each concept's specific and general boundaries by candidate elimination.

    Writes the final ``boundaries`` and a ``trace`` of the boundaries after each example.
    Malformed examples go to ``quarantine``.
    """
    rule_space = RuleSpace(attributes, positive_label)
    examples_df = read_table(spark, examples, "concept_examples")
    learner = ConceptLearner(
        read_table(spark, domains, "attribute_domains"), rule_space
    )
    folder = OutputFolder(output)
    folder.write("quarantine", find_invalid_examples(examples_df, rule_space))
    with scratch_scope(spark):
        trace = learner.trace(examples_df)
        folder.write("trace", trace.steps)
        return folder.write("boundaries", trace.final)


def choose_next_examples(
    spark: SparkSession,
    examples: str,
    domains: str,
    output: str,
    attributes: int = STANDARD_SPACE.width,
    positive_label: str = STANDARD_SPACE.positive_label,
) -> DataFrame:
    """Select the unlabelled example that most evenly splits each concept's version space.

    Writes the selected examples and their attributes to ``to_label``.
    """
    examples_df = read_table(spark, examples, "concept_examples")
    domains_df = read_table(spark, domains, "attribute_domains")
    learner = ConceptLearner(domains_df, RuleSpace(attributes, positive_label))
    unlabelled_df = examples_df.where("label is null").select("seq", "attrs")
    with scratch_scope(spark):
        selected_df = learner.most_disputed(examples_df)
        to_label_df = selected_df.join(unlabelled_df, "seq").select(
            *selected_df.columns, "attrs"
        )
        return OutputFolder(output).write("to_label", to_label_df)
