"""Streams that keep answers over the store current as log records arrive.

Each micro-batch first appends its records to the job's store (idempotent per
batch id), then recomputes its answers with the batch operators over the
store's trailing range at the trigger's ``as_of`` and overwrites the outputs
kept for that ``as_of``.  The recomputation reads only the partitions of its
range, so its cost follows the lookback, not the store's size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators import anomalies as rules
from logweave.operators import metrics, topk
from logweave.operators.filters import lookback
from logweave.plans.dashboard import dashboard_cube, panels_from_cube
from logweave.plans.defaults import DASHBOARD_HOURS, STATISTICS_HOURS
from logweave.plans.report import REPORT_JSON_SCHEMA, analysis_report, from_report_json
from logweave.sources.exports import read_report_json, write_report_json
from logweave.sources.store import append_log_store, read_log_store
from logweave.streaming.common import (
    AsOf,
    as_of_key,
    batch_key,
    for_each_batch,
    prepare,
    read_landed_records,
    remembered,
    store_batch_key,
    trigger_as_of,
    with_trigger,
)

Answers = Callable[[DataFrame, dt.datetime], dict[str, DataFrame]]


def write_answers(answers: dict[str, DataFrame], output_dir: str, as_of: dt.datetime) -> None:
    """Overwrite each named answer kept for ``as_of``, stamped with it."""
    for name, frame in answers.items():
        stamped = frame.withColumn("as_of", F.lit(as_of))
        stamped.write.mode("overwrite").parquet(f"{output_dir}/{name}/at={as_of_key(as_of)}")


def read_answer(spark: SparkSession, output_dir: str, name: str, as_of: AsOf = None) -> DataFrame:
    """One named answer: every ``as_of`` kept, or just the one asked for."""
    frame = spark.read.option("recursiveFileLookup", "true").parquet(f"{output_dir}/{name}")
    if as_of is not None:
        frame = frame.where(F.col("as_of") == F.lit(trigger_as_of(as_of)()))
    return frame


def start_store_refresh(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    refresh: Callable[[DataFrame, dt.datetime], None],
    processing_time: str,
    as_of: AsOf = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch to the store, then call ``refresh(store, as_of)``."""
    prepare(spark)
    clock = trigger_as_of(as_of)
    records = read_landed_records(spark, landing_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, batch_key(batch_id)
        moment = remembered(spark, f"{checkpoint_dir.rstrip('/')}-moments", key, clock())
        append_log_store(batch, store_path, store_batch_key(spark, checkpoint_dir, batch_id))
        refresh(read_log_store(spark, store_path), moment)

    writer = records.writeStream.foreachBatch(for_each_batch(each_batch)).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, processing_time, available_now).start()


def answers_refresh(answers: Answers, output_dir: str) -> Callable[[DataFrame, dt.datetime], None]:
    return lambda store, moment: write_answers(answers(store, moment), output_dir, moment)


def dashboard_kpis_answers(hours: float = DASHBOARD_HOURS) -> Answers:
    return lambda store, as_of: {"kpis": metrics.dashboard_kpis(lookback(store, as_of, hours))}


def frequent_errors_answers(hours: float = DASHBOARD_HOURS) -> Answers:
    return lambda store, as_of: {"frequent_errors": topk.frequent_errors(lookback(store, as_of, hours))}


def anomaly_answers(hours: float = STATISTICS_HOURS) -> Answers:
    return lambda store, as_of: {"findings": rules.anomalies(lookback(store, as_of, hours))}


def dashboard_refresh(output_dir: str, hours: float = DASHBOARD_HOURS) -> Callable[[DataFrame, dt.datetime], None]:
    """Write all eight panels for each trigger from one aggregate of the range.

    The aggregate is kept for the duration of the trigger, so the range is
    scanned once for seven panels and once more for the newest rows.
    """

    def refresh(store: DataFrame, moment: dt.datetime) -> None:
        rows = lookback(store, moment, hours)
        cube = dashboard_cube(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_answers(panels_from_cube(cube, rows), output_dir, moment)
        finally:
            cube.unpersist()

    return refresh


def report_refresh(reports_dir: str) -> Callable[[DataFrame, dt.datetime], None]:
    """Write the analysis report for each trigger, named from its ``as_of``."""
    return lambda store, moment: write_report_json(analysis_report(store, moment), reports_dir, moment)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Every report a stream has written."""
    return from_report_json(read_report_json(spark, reports_dir, REPORT_JSON_SCHEMA))


def start_dashboard_kpis_stream(
    spark: SparkSession, landing_dir: str, store_path: str, output_dir: str, checkpoint_dir: str,
    hours: float = DASHBOARD_HOURS, processing_time: str = "30 seconds", **options,
) -> StreamingQuery:
    """Refresh the dashboard's headline numbers (``kpis``) every 30 seconds."""
    refresh = answers_refresh(dashboard_kpis_answers(hours), output_dir)
    return start_store_refresh(spark, landing_dir, store_path, checkpoint_dir, refresh, processing_time, **options)


def start_frequent_errors_stream(
    spark: SparkSession, landing_dir: str, store_path: str, output_dir: str, checkpoint_dir: str,
    hours: float = DASHBOARD_HOURS, processing_time: str = "30 seconds", **options,
) -> StreamingQuery:
    """Refresh the most-frequent-errors panel (``frequent_errors``) every 30 seconds."""
    refresh = answers_refresh(frequent_errors_answers(hours), output_dir)
    return start_store_refresh(spark, landing_dir, store_path, checkpoint_dir, refresh, processing_time, **options)


def start_anomaly_alerts(
    spark: SparkSession, landing_dir: str, store_path: str, output_dir: str, checkpoint_dir: str,
    hours: float = STATISTICS_HOURS, processing_time: str = "60 seconds", **options,
) -> StreamingQuery:
    """Evaluate both anomaly rules as records arrive; findings land in ``findings``."""
    refresh = answers_refresh(anomaly_answers(hours), output_dir)
    return start_store_refresh(spark, landing_dir, store_path, checkpoint_dir, refresh, processing_time, **options)


def start_dashboard_stream(
    spark: SparkSession, landing_dir: str, store_path: str, output_dir: str, checkpoint_dir: str,
    hours: float = DASHBOARD_HOURS, processing_time: str = "30 seconds", **options,
) -> StreamingQuery:
    """Keep all eight dashboard panels current, one output per panel."""
    refresh = dashboard_refresh(output_dir, hours)
    return start_store_refresh(spark, landing_dir, store_path, checkpoint_dir, refresh, processing_time, **options)


def start_report_stream(
    spark: SparkSession, landing_dir: str, store_path: str, reports_dir: str, checkpoint_dir: str,
    processing_time: str = "300 seconds", **options,
) -> StreamingQuery:
    """Regenerate the analysis report every 300 seconds, one JSON report per ``as_of``."""
    return start_store_refresh(
        spark, landing_dir, store_path, checkpoint_dir, report_refresh(reports_dir), processing_time, **options
    )
