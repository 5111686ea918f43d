"""Stack traces: indented lines that follow a log line and belong to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import WHITE_SPACE_CLASS, line_matches, strip_line
from logweave.operators.lines import POSITION, parse_log_lines

#: Lines of a file that are put in order together.
BLOCK_LINES = 100_000


def attach_stack_traces(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every parsed line that a stack trace follows, with the trace as one text.

    A trace line starts with white space, is not blank and is no log line.  It
    belongs to the nearest line above it in its file that is neither blank nor a
    trace line; if that one does not parse, the trace is left out.  The trace
    keeps the original text of its lines.  Line numbers may have gaps.

    A file is put in order in blocks of ``block_lines`` line numbers; a block
    learns from the ones above it only which line its first trace lines belong
    to.  So a file may hold most of the lines.
    """
    stripped = strip_line(F.col("value"))
    indented = F.col("value").rlike("(?U)^" + WHITE_SPACE_CLASS)
    # Only indented lines are held against the grammar here.
    trace = F.when(indented, ~line_matches(stripped)).otherwise(F.lit(False))
    block = F.floor(F.col("line_no") / F.lit(block_lines)).alias("block")
    marked = lines.where(stripped != "").select(*POSITION, block, trace.alias("trace"), F.when(trace, F.col("value")).alias("value"))
    marked = marked.distinct().withColumn("event", F.when(~F.col("trace"), F.col("line_no")))

    above = Window.partitionBy("source_file", "block").orderBy("line_no")
    within = marked.withColumn("event", F.last("event", ignorenulls=True).over(above)).where("trace")
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        marked.groupBy("source_file", "block")
        .agg(F.max("event").alias("last_event"))
        .select("source_file", "block", F.last("last_event", ignorenulls=True).over(earlier).alias("carried"))
    )
    traces = (
        within.join(blocks, ["source_file", "block"])
        .groupBy("source_file", F.coalesce("event", "carried").alias("event"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("trace"))
        .select("source_file", F.col("event").alias("line_no"), "trace")
    )
    return (
        parse_log_lines(lines)
        .join(traces, POSITION)
        .select(
            *POSITION, "timestamp", "level", "service", "message",
            F.size("trace").cast("long").alias("trace_lines"),
            F.array_join("trace.value", "\n").alias("stack_trace"),
        )
    )
