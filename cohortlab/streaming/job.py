"""Base classes for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab.sources.scratch import scratch_scope
from cohortlab.sources.small import create_small_df
from cohortlab.sources.stored import KeyedTable
from cohortlab.sources.tables import FILES_PER_BATCH, stream_table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output``.

    Each micro-batch is committed under its batch ID. On restart, Spark replays the unfinished batch
    with the same ID and tables that already committed it skip it, giving exactly-once semantics.
    No watermark is set, so late data is never dropped.
    """

    source_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @classmethod
    def describe_arrivals(cls) -> str:
        """Describe the files the job expects in its input directory."""
        return f"Parquet files of {cls.source_table}"

    def arrivals(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read ``input_dir`` as the source stream to pass to :meth:`start`."""
        return stream_table(self.spark, input_dir, self.source_table, files_per_batch)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or processes available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all committed batches. Can be read while the stream is running."""

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(batch_df, batch_id)


class OrderedJob(StreamJob):
    """A stateful streaming job that requires batches to arrive in ``seq`` order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._progress = KeyedTable(
            spark, f"{output}/progress", "last_seq bigint", ["last_seq"]
        )

    def check_order(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the ``seq`` high-water mark, or raise if the batch has a row at or below it."""
        progress_df = self._progress.read(before=batch_id)
        combined_df = batch_df.select("seq").unionByName(
            progress_df, allowMissingColumns=True
        )
        min_seq, prior_max_seq, max_seq = combined_df.selectExpr(
            "min(seq)", "max(last_seq)", "greatest(max(seq), max(last_seq))"
        ).first()
        if None not in (min_seq, prior_max_seq) and min_seq <= prior_max_seq:
            raise ValueError(
                f"seq {min_seq} arrived out of order, after {prior_max_seq}"
            )
        if max_seq is not None:
            self._progress.replace(
                create_small_df(self.spark, [(max_seq,)], progress_df.schema), batch_id
            )


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_df, batch_id):
            # Spark only updates its state when a batch is evaluated, even if already committed.
            batch_df.write.format("noop").mode("append").save()

    def store(self, updates_df: DataFrame, batch_id: int) -> bool:
        """Upsert the updated rows; return False if this batch is already committed."""
        return self.table.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
