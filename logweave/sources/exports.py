"""CSV export for BI tools, JSON reports and rendered text lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.functions.timecols import as_utc

# CSV options that keep text exact: quotes are doubled rather than escaped
# with a backslash, outer spaces are kept, nulls are empty fields while empty
# text is written as "", and times keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}

# ISO-8601 with microseconds and offset, as reports print times.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_csv(rows: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``rows`` as CSV with a header; return the row count.

    The count is gathered while writing (one pass), not by a second scan.
    """
    seen = Observation("csv_export")
    observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return int(seen.get["rows"])


# When reading, an unquoted empty field becomes this marker and is then
# taken as null, while a quoted empty field stays empty text.
_READ_NULL_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` back with its types.

    Null (an empty field) and empty text (``""``) stay distinct.
    """
    reader = spark.read.schema(schema).option("multiLine", "true")
    for key, value in CSV_OPTIONS.items():
        if key not in ("emptyValue", "nullValue"):
            reader = reader.option(key, value)
    return reader.option("emptyValue", "").option("nullValue", _READ_NULL_MARKER).csv(path)


def report_name(as_of: dt.datetime | str) -> str:
    """``report_YYYYMMDD_HHMMSS.json`` for the report's ``as_of``."""
    return "report_" + as_utc(as_of).strftime("%Y%m%d_%H%M%S") + ".json"


def open_filesystem(path: str):
    """``(pyarrow filesystem, path within it)`` for a local, HDFS or object-store path."""
    from urllib.parse import urlparse

    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), urlparse(path).path
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def write_report_json(report: DataFrame, reports_dir: str, as_of: dt.datetime | str) -> str:
    """Write a one-row report as one JSON file named from ``as_of``; return its path.

    Spark serialises the row (null fields written as ``null``, times in
    ISO-8601 with microseconds); the single small document is then written
    as one file.  Writing the same ``as_of`` again overwrites it; a failed
    write raises.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": JSON_TIME_FORMAT}
    rows = report.select(F.to_json(F.struct(*report.columns), options).alias("doc")).take(2)
    if len(rows) != 1:
        raise ValueError(f"a report is one row, got {len(rows)}")
    path = f"{reports_dir.rstrip('/')}/{report_name(as_of)}"
    document = rows[0]["doc"]
    try:
        filesystem, inner = open_filesystem(path)
    except (OSError, ValueError, NotImplementedError):
        # A store pyarrow cannot reach: Spark writes the one document as a
        # single-file folder of the same name, which the reader accepts too.
        spark = report.sparkSession
        spark.createDataFrame([(document,)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return path
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write((document + "\n").encode("utf-8"))
    return path


def read_report_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read reports written by :func:`write_report_json` (a file or a folder of them)."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column as text files, one line per row."""
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``value`` rows, split on line feeds only."""
    return spark.read.option("lineSep", "\n").text(path)
