"""Streaming 5-minute log volume with a 24-hour event-time watermark.

A stateful windowed count runs in update mode: each micro-batch emits the
buckets whose counts changed, and they are written keyed by the batch id.
Reading takes, per bucket, the count from the latest batch that updated it.
A row is dropped only when its time is more than the watermark delay behind
the latest time seen in earlier micro-batches among rows stored on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from logweave.operators.metrics import VOLUME_BUCKET_MINUTES
from logweave.streaming.common import batch_key, prepare, read_landed_records, with_trigger

LATE_ROW_WATERMARK = "24 hours"

VOLUME_UPDATE_SCHEMA = StructType(
    [
        StructField("bucket_start", TimestampType()),
        StructField("bucket_end", TimestampType()),
        StructField("count", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def windowed_counts(records: DataFrame, watermark: str = LATE_ROW_WATERMARK, minutes: int = VOLUME_BUCKET_MINUTES) -> DataFrame:
    """Rows per clock-aligned bucket, with late rows bounded by ``watermark``.

    Rows dated after the moment they were stored (clock skew) get a
    watermark of their own.  Spark's global watermark is the minimum over
    both, so a single far-future row cannot push the watermark past the
    history and drop the good rows that follow it.
    """
    ahead = F.col("timestamp") > F.col("ingestion_time")
    on_time = records.where(~ahead | F.col("ingestion_time").isNull()).withWatermark("timestamp", watermark)
    skewed = records.where(ahead).withWatermark("timestamp", watermark)
    return (
        on_time.unionByName(skewed)
        .groupBy(F.window("timestamp", f"{minutes} minutes").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def start_log_volume(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    processing_time: str = "30 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    watermark: str = LATE_ROW_WATERMARK,
) -> StreamingQuery:
    """Keep 5-minute counts current as records land."""
    prepare(spark)
    counts = windowed_counts(read_landed_records(spark, landing_dir, max_files_per_trigger), watermark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("bucket.start").alias("bucket_start"),
            F.col("bucket.end").alias("bucket_end"),
            F.col("count").cast("bigint").alias("count"),
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
        ).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_key(batch_id)}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return with_trigger(writer, processing_time, available_now).start()


def read_log_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current count per bucket: the latest update of each bucket."""
    updates = spark.read.schema(VOLUME_UPDATE_SCHEMA).option("recursiveFileLookup", "true").parquet(output_dir)
    return updates.groupBy("bucket_start", "bucket_end").agg(
        F.max_by("count", "batch_id").alias("count")
    )
