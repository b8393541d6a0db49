"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "invoice_register", "invoice_stats", "outbound_usage", "inbound_usage", "directory_usage",
    "calling_card_usage", "ring_to_usage", "nonusage_charges", "extract_lines",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="billfold-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("billfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="billfold-out-")


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
