"""Helpers for moving small data, such as model parameters, between Python and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its query plan needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def typed_literal(value: list | dict, data_type: str | DataType) -> Column:
    """Build an array or map literal as a single expression that fails on a type mismatch."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising rather than truncating if the count exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows
