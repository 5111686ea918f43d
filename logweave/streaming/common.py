"""Stream sources, triggers and the output conventions shared by the jobs."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from logweave.functions.timecols import UTC, as_utc
from logweave.schema import LOG_LINE_SCHEMA, LOG_RECORD_SCHEMA
from logweave.session import configure
from logweave.sources.store import with_batches, write_batch

# Keyed state (de-duplication, windowed counts) lives in RocksDB so it can
# exceed executor memory.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

AsOf = dt.datetime | str | None
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def prepare(spark: SparkSession) -> SparkSession:
    """Job settings plus the RocksDB state store unless one is configured."""
    configure(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE_PROVIDER)
    return spark


def read_landed(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def read_landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw-line files (``log_lines`` rows) as a stream."""
    return read_landed(spark, landing_dir, LOG_LINE_SCHEMA, max_files_per_trigger)


def read_landed_records(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log-record files (``log_records`` rows) as a stream."""
    return read_landed(spark, landing_dir, LOG_RECORD_SCHEMA, max_files_per_trigger)


def with_trigger(writer: DataStreamWriter, processing_time: str | None, available_now: bool = False) -> DataStreamWriter:
    """``availableNow`` drains what has landed and stops; otherwise a processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "5 seconds")


def trigger_as_of(as_of: AsOf) -> Callable[[], dt.datetime]:
    """The ``as_of`` a trigger answers for: fixed when given, else the trigger's own time."""
    if as_of is None:
        return lambda: dt.datetime.now(UTC).replace(microsecond=0)
    fixed = as_utc(as_of)
    return lambda: fixed


def remembered(spark: SparkSession, path: str, batch_id: str, moment: dt.datetime) -> dt.datetime:
    """``moment`` the first time a batch runs, and the same again when it is replayed.

    It is written below ``path`` before the batch's work starts, so a replayed
    trigger overwrites its own answer instead of adding another.
    """
    own = f"{path}/{batch_id}"
    schema = StructType([StructField("as_of", LongType())])
    kept = with_batches(spark, own, schema).select("as_of").first()
    if kept is None:
        micros = (as_utc(moment) - _EPOCH) // dt.timedelta(microseconds=1)
        write_batch(spark.createDataFrame([(micros,)], schema), own, batch_id, partition_by=())
        return moment
    return _EPOCH + dt.timedelta(microseconds=kept["as_of"])


def as_of_key(as_of: dt.datetime) -> str:
    """Folder-safe stamp of an ``as_of``: ``YYYYMMDDTHHMMSSffffff``."""
    return as_utc(as_of).strftime("%Y%m%dT%H%M%S%f")


def batch_key(batch_id: int) -> str:
    """Zero-padded micro-batch id, so folders sort in batch order."""
    return f"{int(batch_id):012d}"


def store_batch_key(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """The name of a micro-batch in a store that other streams write to as well.

    Micro-batches of every stream count from zero, so the name also has the
    stream's id.  The id is kept in the checkpoint: a replayed batch finds its
    own name again, and a stream with a new checkpoint has names of its own.
    """
    stream = spark.read.schema("id string").json(f"{checkpoint_dir.rstrip('/')}/metadata").first()["id"]
    return f"{batch_key(batch_id)}-{stream}"


def retried(write: Callable[[], None], attempts: int = 3, pause_seconds: float = 5.0) -> None:
    """Call ``write`` until it succeeds; after ``attempts`` failures the last one is raised.

    Only for writes that replace whatever a failed attempt has left behind.  When
    the last failure ends the stream, a restart repeats the same micro-batch.
    """
    for left in reversed(range(attempts)):
        try:
            return write()
        except Exception:
            if not left:
                raise
            time.sleep(pause_seconds)


def wait(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def for_each_batch(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler so the batch is computed once.

    A handler that runs several actions on its micro-batch would otherwise
    recompute the batch (and any stateful operator before it) per action.
    The batch is bounded by the trigger, so it is persisted for the handler
    and released after it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run
