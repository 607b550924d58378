"""Shared pytest fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from skyframe.operators.relational import create_local_table
from skyframe.queries.registry import all_queries
from skyframe.session import build_session
from skyframe.sources.archive import Archive
from skyframe.sources.tables import SCHEMAS, Tables
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("skyframe-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the directory of a sample dataset large enough to evaluate estimates and models."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that looks up a query result by ``name`` and ``data_dir``.

    Spark planning time dominates small queries, so the module's queries are submitted up front and run four at a time.
    """
    queries, futures = all_queries(), {}
    with ThreadPoolExecutor(4) as pool:
        for params in (
            test.callspec.params
            for test in request.session.items
            if test.module is request.module
        ):
            key = params["name"], request.getfixturevalue(params["data_dir"])
            futures[key] = pool.submit(
                lambda name, folder: queries[name](spark, folder).toArrow(), *key
            )
        yield lambda *key: futures[key].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from dicts, given an input table name or an explicit schema."""
    return lambda schema, *rows: create_local_table(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each archive, keyed by the basename of its root path."""
    plans, original_stage = {}, Archive.stage

    def explain_and_stage(archive, df, *args):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans[Path(archive.root).name] = explain(df._jdf.queryExecution(), "formatted")
        return original_stage(archive, df, *args)

    monkeypatch.setattr(Archive, "stage", explain_and_stage)
    return plans
