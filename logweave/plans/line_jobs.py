"""Jobs over landed raw lines: cleaning, parsing, rejection, accounting,
ingest, archive and the top-errors slice answered straight from lines."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import lines as ops
from logweave.operators import traces
from logweave.plans.defaults import DAY_HOURS, DEFAULT_AS_OF
from logweave.plans.ingest import ingest_lines, ingested_schema, quarantine_schema
from logweave.session import configure, new_work_dir, spread_for_cpu
from logweave.sources.archive import archive_lines, read_archive
from logweave.sources.store import read_batches
from logweave.sources.tables import read_log_lines, table_path

Moment = dt.datetime | str


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, spread over all cores for parsing."""
    configure(spark)
    return spread_for_cpu(read_log_lines(spark, table_path(tables_dir, "log_lines")))


def input_batch_id(path: str) -> str:
    """A stable batch id for one input location, so reruns replace, not add."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped, non-blank lines with their position."""
    return ops.clean_lines(landed_lines(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every line that parses, with its position."""
    return ops.parse_log_lines(landed_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line that does not parse, with the reason."""
    return ops.rejected_lines(landed_lines(spark, tables_dir))


def attach_stack_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that a stack trace follows, each with its whole trace."""
    return traces.attach_stack_traces(landed_lines(spark, tables_dir))


def ingest_line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, blank, parsed and each rejection reason."""
    return ops.line_accounting(landed_lines(spark, tables_dir))


def frequent_errors_from_lines(
    spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS
) -> DataFrame:
    """The five most frequent error messages of the last day, from raw lines."""
    return ops.frequent_errors_from_lines(landed_lines(spark, tables_dir), as_of, hours)


def ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``log_lines`` into a new store and quarantine; return the store.

    The batch id comes from the input location, so running the load again on
    the same input replaces its rows.
    """
    source = table_path(tables_dir, "log_lines")
    work = new_work_dir(spark, "ingest")
    store, quarantine = f"{work}/store", f"{work}/quarantine"
    ingest_lines(landed_lines(spark, tables_dir), store, quarantine, input_batch_id(source))
    return read_batches(spark, store, ingested_schema(ops.POSITION))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines written by an ingest."""
    return read_batches(spark, path, quarantine_schema(ops.POSITION))


def archive_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every landed line, unchanged, to a new text archive; return it read back."""
    source = table_path(tables_dir, "log_lines")
    archive = f"{new_work_dir(spark, 'archive')}/raw"
    lines = ops.distinct_positions(landed_lines(spark, tables_dir).select(*ops.POSITION, "value"))
    archive_lines(lines, archive, input_batch_id(source))
    return read_archive(spark, archive)
