"""The report job and the store maintenance and export jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweave.operators.filters import lookback, project_logs
from logweave.operators.lines import render_log_lines as render
from logweave.plans.defaults import DAY_HOURS, DEFAULT_AS_OF, REBUILT_DAY
from logweave.plans.ingest import rebuild_day
from logweave.plans.report import REPORT_JSON_SCHEMA, analysis_report as build_report, from_report_json
from logweave.schema import LOG_COLUMNS, LOG_RECORD_SCHEMA
from logweave.session import configure, new_work_dir
from logweave.sources.exports import (
    export_csv,
    read_csv_export,
    read_report_json,
    read_text_files,
    write_report_json,
    write_text_lines,
)
from logweave.sources.store import append_log_store as append, compact_log_store as compact, read_log_store
from logweave.sources.tables import read_log_lines, read_log_records, table_path

Moment = dt.datetime | str
EXPORT_COLUMNS = LOG_COLUMNS[:-1]


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_log_records(spark, table_path(tables_dir, "log_records"))


def generate_report(spark: SparkSession, logs: DataFrame, reports_dir: str, as_of: Moment) -> DataFrame:
    """Build the report for ``as_of``, save it as JSON and return it read back.

    A failed read of the store or write of the report raises.
    """
    path = write_report_json(build_report(logs, as_of), reports_dir, as_of)
    return from_report_json(read_report_json(spark, path, REPORT_JSON_SCHEMA))


def analysis_report(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """The analysis report for ``as_of``, written to a new reports folder."""
    reports = new_work_dir(spark, "reports")
    return generate_report(spark, _store(spark, tables_dir), reports, as_of)


def append_log_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append ``log_records`` as one batch to a new store; return the store."""
    store = f"{new_work_dir(spark, 'store')}/logs"
    batch = _store(spark, tables_dir)
    append(batch, store, batch_id="log_records")
    return read_log_store(spark, store)


def rebuild_store_day(spark: SparkSession, tables_dir: str, day: dt.date = REBUILT_DAY) -> DataFrame:
    """Load ``log_records`` into a new store, rebuild one day of it from ``log_lines``; return the store."""
    store = f"{new_work_dir(spark, 'rebuilt')}/logs"
    append(_store(spark, tables_dir), store, batch_id="log_records")
    rebuild_day(read_log_lines(spark, table_path(tables_dir, "log_lines")), store, day)
    return read_log_store(spark, store)


def compact_log_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite ``log_records`` clustered by time to a new location; return it."""
    target = f"{new_work_dir(spark, 'compacted')}/logs"
    compact(_store(spark, tables_dir), target)
    return read_log_store(spark, target)


def export_recent_logs_csv(
    spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS
) -> DataFrame:
    """Export the last day's rows to CSV for a BI tool; return the CSV read back."""
    target = f"{new_work_dir(spark, 'export')}/logs_export"
    rows = project_logs(lookback(_store(spark, tables_dir), as_of, hours))
    export_csv(rows, target)
    schema = StructType([LOG_RECORD_SCHEMA[name] for name in EXPORT_COLUMNS])
    return read_csv_export(spark, target, schema)


def render_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every complete record as a padded text line; return the text read back."""
    target = f"{new_work_dir(spark, 'rendered')}/lines"
    write_text_lines(render(_store(spark, tables_dir)), target)
    return read_text_files(spark, target)

