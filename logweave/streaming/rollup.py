"""A stream that keeps the partial sums of the log store current.

Each trigger sums up its own rows and adds them to the sums of the days they
fall in; no other day and no log row is read again.  A day has two slots.  A
trigger reads the one written last and writes the other, so that a failed write
leaves the day's sums intact, a replayed trigger starts from the same sums as
before, and reading costs the same however many triggers there have been.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from logweave.operators.rollup import ROLLUP_KEYS, ROLLUP_SCHEMA, add_up, rollup
from logweave.streaming.common import for_each_batch, prepare, read_landed_records, store_batch_key, with_trigger

_STORED = StructType(
    [
        *ROLLUP_SCHEMA.fields,
        StructField("stream", StringType()),
        StructField("version", LongType()),
        StructField("day", DateType()),
        StructField("slot", IntegerType()),
    ]
)


def _stored(spark: SparkSession, sums_path: str, days: list[str] | None = None) -> DataFrame:
    """Both slots of the given days, or of all; only the folders of these days are listed."""
    path = sums_path.rstrip("/")
    wanted = f"{path}/day={{{','.join(days)}}}" if days else path
    try:
        return spark.read.schema(_STORED).option("basePath", path).parquet(wanted)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)


def add_to_sums(logs: DataFrame, sums_path: str, stream: str, version: int) -> None:
    """Add the rows of one micro-batch to the stored sums; repeating a ``version`` changes nothing.

    Versions grow by time, and the sums belong to one ``stream``: another one is
    refused, since its versions would not continue the first one's.
    """
    spark = logs.sparkSession
    new = rollup(logs).withColumn("day", F.to_date("bucket_start")).persist()
    try:
        days = [r["day"].isoformat() for r in new.select("day").distinct().collect()]
        if not days:
            return
        stored = _stored(spark, sums_path, days)
        if not stored.where(F.col("stream") != stream).isEmpty():
            raise ValueError(f"{sums_path} has the sums of another stream; give each stream a folder of its own")
        earlier = stored.where(F.col("version") < version)
        latest = earlier.groupBy("day").agg(F.max(F.struct("version", "slot")).alias("latest"))
        # One row for each day of the micro-batch.
        last = latest.select("day", "latest.version", "latest.slot")
        base = earlier.join(last, ["day", "version", "slot"]).select(*new.columns)
        free = last.select("day", (1 - F.col("slot")).alias("slot"))
        (
            add_up(base.unionByName(new), *ROLLUP_KEYS, "day")
            .join(free, "day", "left")
            .withColumns({"slot": F.coalesce("slot", F.lit(0)), "stream": F.lit(stream), "version": F.lit(version).cast("long")})
            .repartition("day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "slot")
            .parquet(sums_path)
        )
    finally:
        new.unpersist()


def read_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    """The current sums: of each day the slot written last."""
    stored = _stored(spark, sums_path)
    last = stored.groupBy("day").agg(F.max("version").alias("version"))
    return stored.join(last, ["day", "version"]).select(*ROLLUP_SCHEMA.fieldNames())


def start_rollup(
    spark: SparkSession,
    landing_dir: str,
    sums_path: str,
    checkpoint_dir: str,
    processing_time: str = "30 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the sums in ``sums_path`` current as log records land; every row counts, however late."""
    prepare(spark)
    records = read_landed_records(spark, landing_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stream = store_batch_key(batch.sparkSession, checkpoint_dir, 0)
        add_to_sums(batch, sums_path, stream, batch_id)

    writer = records.writeStream.foreachBatch(for_each_batch(each_batch)).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, processing_time, available_now).start()
