"""Schemas of the inputs and of the log store, and a conforming projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven fields a log line carries, in line order.
PARSED_FIELDS = [
    "timestamp",
    "level",
    "service",
    "user_id",
    "ip_address",
    "response_time",
    "message",
]

# The log store's columns.  The store has no key: equal rows are separate events.
LOG_COLUMNS = PARSED_FIELDS + ["ingestion_time", "log_date"]

LOG_RECORD_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("level", StringType()),
        StructField("service", StringType()),
        StructField("user_id", StringType()),
        StructField("ip_address", StringType()),
        StructField("response_time", LongType()),
        StructField("message", StringType()),
        StructField("ingestion_time", TimestampType()),
        StructField("log_date", DateType()),
    ]
)

# Landed raw lines: one row per line of a shipped file.
LOG_LINE_SCHEMA = StructType(
    [
        StructField("host", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

# Bytes appended to live files, as a tailer sees them.
LOG_APPEND_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("byte_offset", LongType()),
        StructField("appended_at", TimestampType()),
        StructField("chunk", StringType()),
    ]
)

# Dashboard range selections: the lookback ``hours`` asked for at ``requested_at``.
RANGE_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("hours", IntegerType()),
    ]
)

_TYPES = {f.name: f.dataType for f in LOG_RECORD_SCHEMA.fields}


def conform_logs(df: DataFrame) -> DataFrame:
    """Project any log-shaped frame onto the store's nine typed columns.

    Missing columns become typed nulls (older documents lack fields), present
    ones are cast, and a missing ``log_date`` is derived from ``timestamp``.
    """
    present = set(df.columns)
    cols = []
    for name in LOG_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(_TYPES[name]).alias(name))
        elif name == "log_date" and "timestamp" in present:
            cols.append(F.to_date(F.col("timestamp")).alias(name))
        else:
            cols.append(F.lit(None).cast(_TYPES[name]).alias(name))
    return df.select(*cols)
