"""Batch ingest: landed raw lines into the date-partitioned log store.

Lines are classified once; parsed lines go to the store with their position,
rejected lines go to a quarantine with their reason, blank lines are dropped,
and a bad line never stops the load.  Both outputs are written per batch with
:func:`logweave.sources.store.write_batch`, so rerunning a batch id replaces
its rows instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logweave.functions.timecols import UTC, as_utc
from logweave.operators.lines import POSITION, REJECT_REASONS, classify_lines, distinct_positions, parse_log_lines
from logweave.schema import LOG_RECORD_SCHEMA, PARSED_FIELDS
from logweave.sources.store import replace_day, write_batch
from logweave.sources.tables import read_text_lines

_FIELDS = {f.name: f for f in LOG_RECORD_SCHEMA.fields}
_POSITION_TYPES = {"source_file": StringType(), "line_no": LongType(), "line_offset": LongType()}

# Lines read from plain text files are identified by their file only.
TEXT_POSITION = ["source_file"]


def ingested_schema(position: list[str]) -> StructType:
    """Store rows that keep their source position in front of the log columns."""
    return StructType(
        [StructField(p, _POSITION_TYPES[p]) for p in position]
        + [_FIELDS[name] for name in PARSED_FIELDS + ["ingestion_time", "log_date"]]
    )


def quarantine_schema(position: list[str]) -> StructType:
    return StructType(
        [StructField(p, _POSITION_TYPES[p]) for p in position]
        + [
            StructField("value", StringType()),
            StructField("reason", StringType()),
            StructField("ingestion_time", TimestampType()),
        ]
    )


@dataclass(frozen=True)
class IngestResult:
    """Rows a batch wrote to the store and to the quarantine."""

    batch_id: str
    written: int
    rejected: int


def ingest_lines(
    lines: DataFrame,
    store_path: str,
    quarantine_path: str,
    batch_id: str,
    load_time: dt.datetime | str | None = None,
    position: list[str] | None = None,
    positions_repeat: bool = True,
) -> IngestResult:
    """Load one batch of raw lines; repeated positions load once.

    ``ingestion_time`` is one value for the whole batch (``load_time``,
    default now).  ``log_date`` is the UTC date of the parsed time.  With
    ``positions_repeat=False`` (lines read from files, where equal text is
    always a separate line) nothing is de-duplicated.
    """
    position = position or POSITION
    if lines.isEmpty():
        return IngestResult(str(batch_id), 0, 0)
    stamp = F.lit(as_utc(load_time) if load_time is not None else dt.datetime.now(UTC))
    rejected_value = F.when(F.col("outcome").isin(*REJECT_REASONS), F.col("value"))
    # One classification pass; its de-duplicated result is kept on disk for
    # the two writes instead of running the regular expressions twice.
    outcomes = (
        classify_lines(lines)
        .where(F.col("outcome") != "blank")
        .select(*position, "outcome", *PARSED_FIELDS, rejected_value.alias("value"))
    )
    if positions_repeat:
        outcomes = distinct_positions(outcomes)
    outcomes = outcomes.persist(StorageLevel.DISK_ONLY)
    try:
        parsed = outcomes.where(F.col("outcome") == "parsed").select(
            *position,
            *PARSED_FIELDS,
            stamp.alias("ingestion_time"),
            F.to_date("timestamp").alias("log_date"),
        )
        rejected = outcomes.where(F.col("outcome") != "parsed").select(
            *position, "value", F.col("outcome").alias("reason"), stamp.alias("ingestion_time")
        )
        written = write_batch(parsed, store_path, batch_id)
        quarantined = write_batch(rejected, quarantine_path, batch_id, partition_by=("reason",))
    finally:
        outcomes.unpersist()
    return IngestResult(str(batch_id), written, quarantined)


def ingest_text_files(
    spark,
    paths: list[str],
    store_path: str,
    quarantine_path: str,
    batch_id: str,
    load_time: dt.datetime | str | None = None,
) -> IngestResult:
    """Load plain UTF-8 log files: every line of every file, none de-duplicated.

    Lines are split on line feeds only; a carriage return before the line
    feed is outer white space and is stripped with the rest.
    """
    lines = read_text_lines(spark, *paths)
    return ingest_lines(
        lines, store_path, quarantine_path, batch_id, load_time, TEXT_POSITION, positions_repeat=False
    )


def lines_of_day(lines: DataFrame, day: dt.date) -> DataFrame:
    """The lines that may hold a time on ``day``: those with its date in them, padded or not."""
    return lines.where(F.col("value").rlike(f"{day.year:04d}-0?{day.month}-0?{day.day} "))


def rebuild_day(
    lines: DataFrame,
    store_path: str,
    day: dt.date,
    load_time: dt.datetime | str | None = None,
    position: list[str] | None = None,
) -> int:
    """Replace one UTC day of the store with what the kept raw lines say; return its rows.

    For use after a mended parser or a day loaded twice.  Each line counts once,
    and all rows get one new ``ingestion_time``.  Lines are parsed in full before the
    old rows go, so a line that can't be read costs no data.  Let loads of that
    day finish first: a batch repeated later would add its rows again.
    """
    position = position or POSITION
    stamp = F.lit(as_utc(load_time) if load_time is not None else dt.datetime.now(UTC))
    parsed = parse_log_lines(lines_of_day(lines, day), position).where(F.to_date("timestamp") == F.lit(day))
    rows = parsed.withColumn("ingestion_time", stamp).persist(StorageLevel.DISK_ONLY)
    try:
        count = rows.count()
        replace_day(rows, store_path, day, batch_id="rebuilt")
    finally:
        rows.unpersist()
    return count
