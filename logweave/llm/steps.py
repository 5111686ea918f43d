"""Steps that jobs on texts have in common: results kept on shared storage, and work in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.session import new_work_dir


def saved(rows: DataFrame) -> DataFrame:
    """Write ``rows`` below ``spark.checkpoint.dir`` and read them back.

    The plan starts anew from there, with the true size of the data, and a lost
    executor costs nothing that was written.  Jobs that loop need the true
    sizes: estimates carried through many joins grow without end.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


#: Rows of a few numbers each that fit into every executor's memory.
BROADCAST_ROWS = 2_000_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast in a join if there are few; Spark shuffles them otherwise.  Count only what is saved."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def any_repeated(ids: DataFrame) -> bool:
    """Whether a row of ``ids`` occurs more than once."""
    return not ids.groupBy(*ids.columns).count().where("count > 1").isEmpty()


#: Bytes that a Python worker is given at a time, unless a single row has more.
BATCH_BYTES = 4 << 20


def in_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with batches of bounded size.

    Spark bounds a batch by its number of rows, and ten thousand long texts take
    more memory than a worker should need.  The bound is a setting of the
    session and stays in force there.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows.mapInArrow(run, schema)
