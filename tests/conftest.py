"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

from logweave.session import configure

# Collected Spark timestamps are naive local times; make local time UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("log_lines", "log_records", "log_appends", "range_requests")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logweave-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per log table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
