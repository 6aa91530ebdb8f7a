"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from cohortlab.operators.joins import BROADCAST_LIMIT_SETTING
from cohortlab.operators.ordering import TASK_ROWS_SETTING
from cohortlab.session import build_session
from tests import made_up
from tests.support import assert_scalable, physical_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cohortlab-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scalable_plans(monkeypatch):
    """Fail the test if a collected or written DataFrame has a query plan that cannot scale."""

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_scalable(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "collect", with_plan_check(DataFrame.collect, lambda df: df)
    )
    checked_write = with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with ties, nulls, malformed rows and hot keys (a third of the rows)."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    if request.param == "sample_dir":
        request.getfixturevalue("scalable_plans")
    return request.getfixturevalue(request.param)


@pytest.fixture
def tight_limits(spark):
    """Lower thresholds so small tables count as too large to broadcast or sort in one task."""
    limits = {
        BROADCAST_LIMIT_SETTING: 400,
        TASK_ROWS_SETTING: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield
