"""The log store: a Parquet dataset partitioned by ``log_date``.

Appends are idempotent per batch: every batch writes its own
``log_date=D/ingest_batch=B`` partitions with dynamic partition overwrite, so
a retried or replayed batch replaces what it wrote before and never adds
copies.  :func:`replace_day` swaps all rows of one day, and
:func:`compact_log_store` rewrites a store clustered by time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from logweave.schema import LOG_COLUMNS, LOG_RECORD_SCHEMA, conform_logs

BATCH_COLUMN = "ingest_batch"
# Batch id of rows that a compaction has rewritten, and where, below the
# store, it lists the batches they came from (readers skip the name).
COMPACTED = "compacted"
COMPACTED_BATCHES = "_compacted_batches"


def write_batch(rows: DataFrame, path: str, batch_id: str, partition_by: tuple[str, ...] = ("log_date",)) -> int:
    """Write one batch below ``path`` idempotently; return the rows written.

    The batch lands in its own ``<partition_by>/ingest_batch=<batch_id>``
    partitions with dynamic partition overwrite: a retried or replayed batch
    replaces exactly what it wrote before, and a batch without rows creates
    no partition.  A batch that a compaction has taken in is not written again.
    Rows are counted while writing, not by a second pass.
    """
    if not _compacted_batches(rows.sparkSession, path).where(F.col(BATCH_COLUMN) == str(batch_id)).isEmpty():
        return 0
    seen = Observation()
    batch = rows.withColumn(BATCH_COLUMN, F.lit(str(batch_id))).observe(
        seen, F.count(F.lit(1)).alias("rows")
    )
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )
    return int(seen.get["rows"])


def append_log_store(records: DataFrame, store_path: str, batch_id: str) -> bool:
    """Append one batch of records to the store; return whether it wrote.

    No deduplication happens: equal rows are separate events.  An empty batch
    writes nothing.  Writing the same ``batch_id`` again replaces that
    batch's partitions, so retries and replays add nothing; a batch that a
    compaction has taken in is not written again.
    """
    return not records.isEmpty() and write_batch(conform_logs(records), store_path, batch_id) > 0


def replace_day(rows: DataFrame, store_path: str, day: dt.date, batch_id: str) -> None:
    """Make ``rows`` the only rows of one ``log_date``, whichever batches the day's rows came from.

    Only the day's folder is written; the files of all other days stay as they
    are.  Without rows the day ends up empty.  The old rows are gone before the
    new ones are complete, so ``rows`` must not come from the store, and a run that
    failed has to be repeated.
    """
    (
        rows.drop("log_date")
        .withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BATCH_COLUMN)
        .parquet(f"{store_path.rstrip('/')}/log_date={day.isoformat()}")
    )


def _read_or_empty(spark: SparkSession, path: str, schema: StructType, within: str = "") -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path.rstrip('/')}/{within}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_batches(spark: SparkSession, path: str, schema: StructType, within: str = "") -> DataFrame:
    """Rows written by :func:`write_batch` with their batch ids; no rows before the first write.

    ``within`` is a pattern of partition folders below ``path``; the files of others are not even listed.
    """
    return _read_or_empty(spark, path, StructType([*schema.fields, StructField(BATCH_COLUMN, StringType())]), within)


def _compacted_batches(spark: SparkSession, store_path: str) -> DataFrame:
    return _read_or_empty(spark, f"{store_path}/{COMPACTED_BATCHES}", StructType([StructField(BATCH_COLUMN, StringType())]))


def store_batches(spark: SparkSession, store_path: str) -> DataFrame:
    """The ids of all batches in a store, those taken in by earlier compactions included."""
    own = with_batches(spark, store_path, LOG_RECORD_SCHEMA).select(BATCH_COLUMN).where(F.col(BATCH_COLUMN) != COMPACTED)
    return own.unionByName(_compacted_batches(spark, store_path)).distinct()


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written by :func:`write_batch`, with the given columns."""
    return with_batches(spark, path, schema).select(*schema.fieldNames())


def read_log_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store's nine columns; ``log_date`` stays a partition column.  A store without a batch is empty."""
    return with_batches(spark, store_path, LOG_RECORD_SCHEMA).select(*LOG_COLUMNS)


# Rows per compacted file: a few hundred MB of Parquet, large enough for
# efficient scans, small enough that a time filter skips most of a day.
COMPACT_ROWS_PER_FILE = 5_000_000


def compact_log_store(
    logs: DataFrame,
    target_path: str,
    partitions: int | None = None,
    rows_per_file: int = COMPACT_ROWS_PER_FILE,
    batches: DataFrame | None = None,
) -> None:
    """Rewrite ``logs`` to a new location clustered by time.

    Rows are range-partitioned on ``(log_date, timestamp)`` with each row's
    input position breaking ties, so each file covers a narrow time span and
    no single timestamp, or group of copies, piles up in one task; files are
    sorted by time, so Parquet row-group statistics let time filters skip
    unrelated data.  Bloom filters
    on ``level`` and ``service`` let equality lookups skip row groups too.
    The rows are unchanged as a multiset.  A rerun after a failure replaces
    the target's partial output; a target inside the input is refused, so the
    live store is never rewritten in place.  ``partitions`` sets the range
    partitions (default: one for every ``rows_per_file`` rows, so tasks don't grow
    with the store); ``rows_per_file`` caps each output file.

    The result is a store like any other and takes further batches.  With
    ``batches`` (:func:`store_batches` of the input) it also knows which ones it
    holds, so a replay of one of them adds nothing.
    """
    target = target_path.rstrip("/")
    if any(_within(path, target) for path in logs.inputFiles()):
        raise ValueError(f"compaction must write to a new location, not into its input {target_path}")
    rows = conform_logs(logs)
    # Each row's position in the input: equal times, even identical copies,
    # still spread over range partitions.
    keys = [F.col("log_date"), F.col("timestamp"), F.monotonically_increasing_id()]
    # Parquet files know their numbers of rows, so counting a store reads no column.
    partitions = partitions or max(1, -(-logs.count() // int(rows_per_file)))
    (
        rows.repartitionByRange(partitions, *keys)
        .sortWithinPartitions("log_date", "timestamp")
        .withColumn(BATCH_COLUMN, F.lit(COMPACTED))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", int(rows_per_file))
        .option("parquet.bloom.filter.enabled#level", "true")
        .option("parquet.bloom.filter.enabled#service", "true")
        .partitionBy("log_date", BATCH_COLUMN)
        .parquet(target_path)
    )
    if batches is not None:
        batches.select(BATCH_COLUMN).write.mode("overwrite").parquet(f"{target_path}/{COMPACTED_BATCHES}")


def _within(path: str, folder: str) -> bool:
    """Whether ``path`` lies in ``folder`` (``file:`` prefixes ignored)."""

    def plain(p: str) -> str:
        return p[len("file:"):].lstrip("/") if p.startswith("file:") else p.lstrip("/")

    inner, outer = plain(path), plain(folder)
    return inner == outer or inner.startswith(outer + "/")
