"""Streaming ingest and archive of landed raw lines.

Both jobs read the landing folder on their own checkpoints, so archiving
never waits for parsing and vice versa.  A re-sent line (same file position,
same row, same arrival time) is found in an index of the positions loaded so
far; see :mod:`logweave.streaming.positions`.  A line is never too late.  Each
micro-batch writes under its own batch id, so a replay after a failure
overwrites instead of duplicating.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logweave.functions.timecols import UTC
from logweave.operators.lines import POSITION, distinct_positions
from logweave.plans.ingest import TEXT_POSITION, ingest_lines
from logweave.sources.archive import archive_lines
from logweave.streaming.common import (
    batch_key,
    for_each_batch,
    prepare,
    read_landed_lines,
    store_batch_key,
    with_trigger,
)
from logweave.streaming.positions import not_loaded, positions_path

INGEST_METRICS_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("rows_written", LongType()),
        StructField("rows_rejected", LongType()),
        StructField("finished_at", TimestampType()),
        StructField("store_batch", StringType()),
    ]
)


def start_line_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    quarantine_path: str,
    metrics_path: str,
    checkpoint_dir: str,
    processing_time: str = "3 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse newly landed lines into the store; quarantine the rest; record metrics.

    Every micro-batch stamps one ``ingestion_time`` and writes one metrics
    row: rows written to the store and rows rejected.
    """
    prepare(spark)
    positions = positions_path(checkpoint_dir)
    lines = read_landed_lines(spark, landing_dir, max_files_per_trigger)
    # Lines per micro-batch also show in the query's progress (observedMetrics).
    lines = lines.observe("landed_lines", F.count(F.lit(1)).alias("lines"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches without input write nothing and record nothing.
        if batch.isEmpty():
            return
        key = store_batch_key(batch.sparkSession, checkpoint_dir, batch_id)
        result = ingest_lines(not_loaded(batch, positions, batch_key(batch_id)), store_path, quarantine_path, key)
        row = [(int(batch_id), result.written, result.rejected, dt.datetime.now(UTC), key)]
        metrics = batch.sparkSession.createDataFrame(row, INGEST_METRICS_SCHEMA)
        metrics.coalesce(1).write.mode("overwrite").parquet(f"{metrics_path}/batch={key}")

    writer = lines.writeStream.foreachBatch(for_each_batch(each_batch)).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, processing_time, available_now).start()


def read_ingest_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Per micro-batch: rows written and rejected."""
    return (
        spark.read.schema(INGEST_METRICS_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(metrics_path)
        .orderBy("batch_id")
    )


def start_line_archive(
    spark: SparkSession,
    landing_dir: str,
    archive_path: str,
    checkpoint_dir: str,
    processing_time: str = "5 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Copy newly landed lines, unchanged and each position once, to the archive."""
    prepare(spark)
    positions = positions_path(checkpoint_dir)
    lines = read_landed_lines(spark, landing_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        new = not_loaded(batch, positions, key).select(*POSITION, "value")
        archive_lines(distinct_positions(new), archive_path, store_batch_key(batch.sparkSession, checkpoint_dir, batch_id))

    writer = lines.writeStream.foreachBatch(for_each_batch(each_batch)).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, processing_time, available_now).start()


def start_text_ingest(
    spark: SparkSession,
    text_dir: str,
    store_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    processing_time: str = "3 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> StreamingQuery:
    """Parse finished plain-text log files moved into ``text_dir``.

    Each file is read once (the file source records it in the checkpoint);
    every line of it loads, equal text included.  Use ``path_glob`` (for
    example ``*.log``) to pick files in a shared folder.
    """
    prepare(spark)
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(text_dir).select(
        F.col("_metadata.file_path").alias("source_file"), F.make_valid_utf8("value").alias("value")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(
            batch, store_path, quarantine_path, store_batch_key(batch.sparkSession, checkpoint_dir, batch_id),
            position=TEXT_POSITION, positions_repeat=False,
        )

    writer = lines.writeStream.foreachBatch(for_each_batch(each_batch)).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, processing_time, available_now).start()
