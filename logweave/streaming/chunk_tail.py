"""Tailing a stream of appended chunks with the distributed line rebuild.

Each micro-batch combines its new chunks with the state the previous
micro-batch left (each file's open line so far, chunks that arrived ahead of
a gap, and the byte position read up to), rebuilds lines with
:func:`logweave.operators.appends.rebuild_lines`, and writes the completed
lines and the next state under its batch id.  No step gathers one file's
bytes in one task, so a file holding a large share of the appends spreads
over the cluster like any other data.  A replayed micro-batch reads the same
previous state and overwrites its own outputs, so each line is emitted once.

A chunk that lies wholly in bytes already read is a repeat and is dropped,
unless it was appended after everything read so far.  That, or a chunk that
overlaps the bytes read partly, means the file shrank or was rewritten, and the
micro-batch fails with that message.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logweave.operators.appends import chunk_pieces, complete_lines, rebuild_lines
from logweave.streaming.common import batch_key

PENDING_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("byte_offset", LongType()),
        StructField("chunk", StringType()),
    ]
)
POSITION_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("next_offset", LongType()),
        StructField("line_start", LongType()),
        StructField("last_appended", TimestampType()),
    ]
)


def _state(spark: SparkSession, state_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Pending chunks and read positions left by micro-batch ``batch_id`` (empty before the first)."""
    if batch_id < 0:
        # The limit shows the optimizer that there are no rows; without it Python workers start to send none.
        return spark.createDataFrame([], PENDING_SCHEMA).limit(0), spark.createDataFrame([], POSITION_SCHEMA).limit(0)
    folder = f"{state_dir}/batch={batch_key(batch_id)}"
    return (
        spark.read.schema(PENDING_SCHEMA).parquet(f"{folder}/pending"),
        spark.read.schema(POSITION_SCHEMA).parquet(f"{folder}/positions"),
    )


def placed_chunks(chunks: DataFrame, pending: DataFrame, positions: DataFrame) -> DataFrame:
    """New and pending chunks, each once, and whether they continue their file without a gap.

    Besides the chunk: its end, the byte where the file's open line begins
    (``region_start``), and ``contiguous``.
    """
    arrived = (
        chunks.withColumn("_pending", F.lit(False))
        .unionByName(pending.withColumn("_pending", F.lit(True)), allowMissingColumns=True)
        .withColumn("end_offset", F.col("byte_offset") + F.octet_length("chunk"))
    )

    # Drop repeats of bytes already read; stop on a chunk overlapping them.
    checked = arrived.join(positions, "source_file", "left").where(
        F.col("_pending")
        | F.col("next_offset").isNull()
        | (F.col("byte_offset") >= F.col("next_offset"))
        | F.when(
            (F.col("end_offset") > F.col("next_offset")) | (F.col("appended_at") > F.col("last_appended")),
            F.raise_error(
                F.concat(
                    F.col("source_file"), F.lit(": chunk at byte "), F.col("byte_offset").cast("string"),
                    F.lit(" overlaps bytes read up to "), F.col("next_offset").cast("string"),
                    F.lit("; the file shrank or was rewritten"),
                )
            ),
        ).otherwise(F.lit(False))
    )
    candidates = checked.select("source_file", "byte_offset", "chunk").distinct()

    # The chunks that continue each file without a gap from its open line.
    # Only offsets and lengths go through the per-file windows; the text
    # joins back on (file, offset), so no file's bytes gather in one task.
    extents = checked.select(
        "source_file",
        "byte_offset",
        "end_offset",
        F.coalesce("line_start", F.lit(0)).cast("bigint").alias("region_start"),
    ).distinct()
    earlier = Window.partitionBy("source_file").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("source_file")
    layout = (
        extents.withColumn("_reach", F.coalesce(F.max("end_offset").over(earlier), F.col("region_start")))
        .withColumn("_gap", F.min(F.when(F.col("byte_offset") > F.col("_reach"), F.col("byte_offset"))).over(whole_file))
        .select(
            "source_file",
            "byte_offset",
            "end_offset",
            "region_start",
            (F.col("_gap").isNull() | (F.col("byte_offset") < F.col("_gap"))).alias("contiguous"),
        )
    )
    return candidates.join(layout, ["source_file", "byte_offset"])


@contextmanager
def tail_step(chunks: DataFrame, state_dir: str, batch_id: int) -> Iterator[DataFrame]:
    """Completed lines of one micro-batch of chunks; writes the next state.

    Gives ``(source_file, line_offset, value)`` for every line this batch
    completes.  The caller writes them within the ``with`` block; this function
    writes the state.  Lines are rebuilt once, for the state and the caller
    alike, and kept until the block ends.
    """
    spark = chunks.sparkSession
    pending, positions = _state(spark, state_dir, batch_id - 1)
    placed = placed_chunks(chunks, pending, positions).persist()
    region = placed.where("contiguous").select("source_file", "byte_offset", "chunk", "region_start")
    # Lines within a chunk and lines across chunks both come from these; on disk, they take no memory.
    pieces = chunk_pieces(region).persist(StorageLevel.DISK_ONLY)
    lines = rebuild_lines(pieces).persist()
    try:
        unfinished = lines.where(~F.col("complete"))
        held = placed.where(~F.col("contiguous")).select("source_file", "byte_offset", "chunk")
        opened = unfinished.where(F.col("value") != "").select(
            "source_file", F.col("line_offset").alias("byte_offset"), F.col("value").alias("chunk")
        )
        # Every file of the batch or the state: where it moved to, or else where it stays.
        moved = (
            positions.unionByName(
                chunks.select("source_file", F.col("appended_at").alias("last_appended")), allowMissingColumns=True
            )
            .unionByName(
                placed.where("contiguous").select("source_file", F.col("end_offset").alias("_reached")), allowMissingColumns=True
            )
            .unionByName(unfinished.select("source_file", F.col("line_offset").alias("_open")), allowMissingColumns=True)
            .groupBy("source_file")
            .agg(*[F.max(c).alias(c) for c in ("next_offset", "line_start", "last_appended", "_reached", "_open")])
            .select(
                "source_file",
                F.coalesce("_reached", "next_offset").alias("next_offset"),
                F.coalesce("_open", "_reached", "line_start").alias("line_start"),
                "last_appended",
            )
            .where(F.col("next_offset").isNotNull())
        )
        folder = f"{state_dir}/batch={batch_key(batch_id)}"
        opened.unionByName(held).write.mode("overwrite").parquet(f"{folder}/pending")
        moved.write.mode("overwrite").parquet(f"{folder}/positions")
        yield complete_lines(lines)
    finally:
        lines.unpersist()
        pieces.unpersist()
        placed.unpersist()
