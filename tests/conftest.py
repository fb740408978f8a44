"""Shared fixtures: one local Spark session.

The folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` test tables
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from table_checks import data_dir

TABLES = ("observations", "weather_lines", "stations", "text_lines", "uniform_draws")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loomstat-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("loomstat-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(spark):
    """The project's tables at sf0.01, as Spark frames."""
    return {t: spark.read.parquet(os.path.join(data_dir(), f"{t}.parquet")) for t in TABLES}


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir(), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="loomstat-run-")
