"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.small import create_small_df
from cohortlab.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}
_TABLE_SCHEMAS = {
    **SCHEMAS,
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def create_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the table's schema, repartitioned so tests cannot rely on row order."""
    return create_small_df(spark, rows, SCHEMAS[table_name]).repartition(3)


def write_rows(path: Path | str, table_name: str, rows: Iterable[tuple]) -> str:
    """Write rows to a single Parquet file using the table's schema."""
    fields = (field.split() for field in _TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``data_dir``; omitted tables are written with no rows."""
    for table_name in _TABLE_SCHEMAS:
        write_rows(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    records = pq.read_table(
        table_path(data_dir, table_name), columns=columns
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def read_text(output_dir: Path) -> str:
    """Read text output by concatenating its part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_rows(result_df, expected)


def assert_rows(
    result: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-8
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no cross or nested-loop join, row-wise Python UDF or single-partition window."""
    plan = physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
