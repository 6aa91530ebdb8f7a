"""Output directory handling for job results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cohortlab.sources.files import MARK_SUCCESS_SETTING, count_matches, is_file

_SPARK_FILES_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary}"
_MODEL_ID_FIELD = "model_id"


@dataclass(frozen=True)
class OutputFolder:
    """Named job outputs, each in a subdirectory of ``root`` marked complete by ``_SUCCESS``.

    A write overwrites any complete or partial output of the same name, so an interrupted job can
    safely be rerun. Nothing else in ``root`` is modified, and writing to a subdirectory that
    contains anything other than Spark output files raises an error.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        self._writer(name, df).parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def write_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of bounded size as a single file, preserving row order."""
        return self.write(name, df.coalesce(1))

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write one string column as text; part files sorted by name preserve the row order."""
        self._writer(name, lines).text(self.path(name))

    def write_model(
        self, tables: Mapping[str, DataFrame], summaries: Mapping[str, DataFrame]
    ) -> None:
        """Write a model's tables, tagging each with the same newly generated model ID."""
        metadata = {_MODEL_ID_FIELD: uuid4().hex}
        for name, df in {**tables, **summaries}.items():
            write = self.write_summary if name in summaries else self.write
            write(name, df.withMetadata(df.columns[0], metadata))

    def read_model(self, spark: SparkSession, *names: str) -> list[DataFrame]:
        """Read a model's tables, raising if a failed save left them incomplete or mismatched."""
        tables = [spark.read.parquet(self.path(name)) for name in names]
        model_ids = {table.schema[0].metadata.get(_MODEL_ID_FIELD) for table in tables}
        is_complete = all(
            is_file(spark, f"{self.path(name)}/_SUCCESS") for name in names
        )
        if len(model_ids) > 1 or not is_complete:
            raise OSError(
                f"the model in {self.root} was not saved completely; train it again"
            )
        return tables

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        spark, path = df.sparkSession, self.path(name)
        n_entries = count_matches(spark, f"{path}/*")
        if is_file(spark, path) or n_entries > count_matches(
            spark, f"{path}/{_SPARK_FILES_GLOB}"
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier result"
            )
        return df.write.mode("overwrite").option(MARK_SUCCESS_SETTING, True)
