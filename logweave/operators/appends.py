"""Complete lines from the chunks appended to growing log files.

A file's content is its chunks in byte order; a repeated chunk (same file
and offset) is one chunk.  A line is the text between line feeds, without
the line feed and one carriage return before it; only lines ended by a line
feed exist yet, so a file's unfinished last line waits.  Each line is
identified by the byte offset of its first byte.

The rebuild is a distributed job, not a per-file loop:

1. Each chunk reports where the line still open at its end began (the byte
   after its last line feed), if it holds a line feed at all.
2. The start of the line a chunk's first piece continues is the latest such
   position in earlier chunks of the file: a running maximum computed first
   within fixed-size byte segments and then across segments, so a large
   file never gathers its chunks in one task.
3. Chunks are split on line feeds; pieces that begin and end a line inside
   one chunk are lines already.  Only pieces crossing chunk boundaries are
   grouped by ``(file, line start)`` and joined in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the byte segments the running maximum is split into.
SEGMENT_BYTES = 64 * 1024 * 1024

FILE_KEY = ["source_file", "byte_offset"]


def unique_chunks(appends: DataFrame) -> DataFrame:
    """One row per ``(source_file, byte_offset)``; repeated chunks are equal rows."""
    return appends.select("source_file", "byte_offset", "chunk").distinct()


def open_line_starts(chunks: DataFrame) -> DataFrame:
    """Per chunk offset: ``prev_open``, the start of the line open before it begins.

    Only maxima over strictly smaller offsets are taken, so repeated chunks
    need not be removed first: copies change no maximum and get equal
    results.  The output has one row per distinct ``(source_file, byte_offset)``.
    """
    chunk = F.col("chunk")
    region_start = _region_start(chunks)
    after_last_lf = F.octet_length(F.substring_index(chunk, "\n", -1))
    open_at_end = (
        F.when(F.instr(chunk, "\n") > 0, F.col("byte_offset") + F.octet_length(chunk) - after_last_lf)
        .when(F.col("byte_offset") == region_start, region_start.cast("bigint"))
    )
    meta = chunks.select(
        "source_file",
        "byte_offset",
        F.floor(F.col("byte_offset") / F.lit(SEGMENT_BYTES)).alias("_segment"),
        open_at_end.alias("_open"),
        region_start.cast("bigint").alias("_start"),
    )
    earlier_in_segment = (
        Window.partitionBy("source_file", "_segment")
        .orderBy("byte_offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier_segments = (
        Window.partitionBy("source_file").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        meta.groupBy("source_file", "_segment")
        .agg(F.max("_open").alias("_segment_open"))
        .withColumn("_carry", F.max("_segment_open").over(earlier_segments))
        .select("source_file", "_segment", "_carry")
    )
    return (
        meta.withColumn("_in_segment", F.max("_open").over(earlier_in_segment))
        .join(carried, ["source_file", "_segment"])
        .select(
            "source_file",
            "byte_offset",
            F.coalesce(F.greatest("_in_segment", "_carry"), F.col("_start")).cast("bigint").alias("prev_open"),
        )
        .distinct()
    )


def _region_start(chunks: DataFrame):
    """Where each file's known content begins: ``region_start`` if given, else byte 0."""
    return F.col("region_start") if "region_start" in chunks.columns else F.lit(0).cast("bigint")


def chunk_pieces(appends: DataFrame) -> DataFrame:
    """Unique chunks split on line feeds: one row per piece with its byte and line start.

    An optional ``region_start`` column gives, per file, the byte where the
    chunks begin at a line start (default 0, the start of the file).
    """
    columns = ["source_file", "byte_offset", "chunk"] + (
        ["region_start"] if "region_start" in appends.columns else []
    )
    starts = open_line_starts(appends.select(*columns))
    with_start = unique_chunks(appends).join(starts, FILE_KEY)
    exploded = with_start.select(
        "source_file",
        "byte_offset",
        "prev_open",
        F.size(F.split("chunk", "\n", -1)).alias("_pieces"),
        F.posexplode(F.split("chunk", "\n", -1)).alias("pos", "text"),
    )
    before = (
        Window.partitionBy(*FILE_KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_bytes = F.coalesce(F.sum(F.octet_length("text") + F.lit(1)).over(before), F.lit(0))
    return exploded.select(
        "source_file",
        (F.col("byte_offset") + prior_bytes).cast("bigint").alias("piece_start"),
        F.when(F.col("pos") == 0, F.col("prev_open"))
        .otherwise(F.col("byte_offset") + prior_bytes)
        .cast("bigint")
        .alias("line_start"),
        (F.col("pos") < F.col("_pieces") - 1).alias("ends_line"),
        "text",
    )


def drop_carriage_return(text):
    """The line's text without the one carriage return before its line feed."""
    return F.regexp_replace(text, "\r\\z", "")


def rebuild_lines(pieces: DataFrame) -> DataFrame:
    """Every line of :func:`chunk_pieces` as ``(source_file, line_offset, value, complete)``.

    Lines ended by a line feed are ``complete``.  The others are what a file's
    unfinished last line has so far, carriage returns included; where a chunk
    ends with a line feed, that is an empty text at its end.  ``pieces`` is read
    twice, so keep it when splitting the chunks again would cost more.
    """
    whole = F.col("ends_line") & (F.col("line_start") == F.col("piece_start"))
    single = pieces.where(whole).select(
        "source_file",
        F.col("line_start").alias("line_offset"),
        drop_carriage_return(F.col("text")).alias("value"),
        F.lit(True).alias("complete"),
    )
    joined = (
        pieces.where(~whole)
        .groupBy("source_file", "line_start")
        .agg(
            F.max("ends_line").alias("complete"),
            F.sort_array(F.collect_list(F.struct("piece_start", "text"))).alias("_parts"),
        )
        .withColumn("_text", F.array_join(F.transform("_parts", lambda p: p["text"]), ""))
        .select(
            "source_file",
            F.col("line_start").alias("line_offset"),
            F.when(F.col("complete"), drop_carriage_return(F.col("_text"))).otherwise(F.col("_text")).alias("value"),
            "complete",
        )
    )
    return single.unionByName(joined)


def complete_lines(lines: DataFrame) -> DataFrame:
    """The lines of :func:`rebuild_lines` that a line feed has ended."""
    return lines.where("complete").select("source_file", "line_offset", "value")


def lines_from_appends(appends: DataFrame) -> DataFrame:
    """Every complete line as ``(source_file, line_offset, value)``."""
    return complete_lines(rebuild_lines(chunk_pieces(appends)))
