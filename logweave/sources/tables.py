"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.schema import (
    LOG_APPEND_SCHEMA,
    LOG_COLUMNS,
    LOG_LINE_SCHEMA,
    LOG_RECORD_SCHEMA,
    RANGE_REQUEST_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log_records(spark: SparkSession, path: str) -> DataFrame:
    """The log store (a Parquet dataset, optionally partitioned by ``log_date``)."""
    return spark.read.schema(LOG_RECORD_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw lines with their file, line number and arrival time."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(path)


def read_log_appends(spark: SparkSession, path: str) -> DataFrame:
    """Chunks appended to live log files."""
    return spark.read.schema(LOG_APPEND_SCHEMA).parquet(path)


def read_range_requests(spark: SparkSession, path: str) -> DataFrame:
    """Dashboard range selections."""
    return spark.read.schema(RANGE_REQUEST_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Plain UTF-8 log files as ``(source_file, value)``, one row per line.

    Lines are split on line feeds only, so a carriage return before the line
    feed stays in ``value`` (it is white space that stripping removes).
    Invalid UTF-8 byte sequences are replaced with U+FFFD so one damaged
    line cannot stop a load.
    """
    return (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(F.col("_metadata.file_path").alias("source_file"), F.make_valid_utf8("value").alias("value"))
    )
