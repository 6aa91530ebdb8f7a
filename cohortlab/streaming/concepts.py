"""Online concept learning from a stream of examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.functions.rules import STANDARD_SPACE, RuleSpace
from cohortlab.operators.version_space import (
    CONCEPT_SCHEMA,
    ConceptLearner,
    boundaries,
    filter_labelled_examples,
)
from cohortlab.sources.scratch import materialize
from cohortlab.sources.stored import KeyedTable
from cohortlab.sources.tables import read_table
from cohortlab.streaming.evidence import few_concepts_at_a_time, accumulate_evidence
from cohortlab.streaming.job import OrderedJob


class VersionSpaces(OrderedJob):
    """Maintain each concept's version space boundaries in ``concepts``.

    Spark's state store holds a bounded-size summary of each concept's examples. A batch with
    labelled examples that are out of ``seq`` order raises an error.
    """

    source_table = "concept_examples"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        domains_path: str,
        attributes: int = STANDARD_SPACE.width,
    ):
        super().__init__(spark, output)
        domains_df = read_table(spark, domains_path, "attribute_domains")
        self._learner = ConceptLearner(domains_df, RuleSpace(attributes))
        self.concepts = KeyedTable(
            spark, f"{output}/concepts", CONCEPT_SCHEMA, ["concept_id"]
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        with few_concepts_at_a_time(stream_df.sparkSession):
            return super().start(stream_df, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        space = self._learner.space
        return accumulate_evidence(filter_labelled_examples(stream_df, space), space)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        self.check_order(
            updates_df.selectExpr("explode(array(first_seq, last_seq)) as seq"),
            batch_id,
        )
        self.concepts.upsert(self._learner.conclude(updates_df), batch_id)

    def result(self) -> DataFrame:
        return boundaries(self.concepts.read(), self._learner.space)
