"""Raw lines to typed records: strip, classify, parse and reject.

A landed line is identified by ``(source_file, line_no)``; a re-sent line
repeats that position and its whole row, while equal text at another position
is another line.  Every operator classifies first (a narrow, per-row JVM
expression) and removes repeated positions afterwards, on just the columns it
needs, so the shuffle that removes copies moves as little as possible.

Each non-blank line gets exactly one outcome: ``parsed``, or rejected as
``no_match`` (the grammar fails), ``bad_timestamp`` (the time is not a real
time) or ``bad_response_time`` (the latency does not fit 64 bits);
``bad_timestamp`` wins when both apply.  Blank lines are ``blank``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import line_groups, line_matches, parse_time, render_line, strip_line
from logweave.functions.timecols import lookback_cutoff
from logweave.operators.filters import is_error
from logweave.operators.metrics import key_counts
from logweave.operators.topk import FREQUENT_ERRORS_TOP_N, take_ranked
from logweave.schema import PARSED_FIELDS

POSITION = ["source_file", "line_no"]
OUTCOMES = ("blank", "parsed", "no_match", "bad_timestamp", "bad_response_time")
REJECT_REASONS = OUTCOMES[2:]


def distinct_positions(lines: DataFrame) -> DataFrame:
    """One row per line position; repeated positions are copies of one line.

    Copies of a line are equal rows, and every derived column is a function
    of the row, so a hash ``distinct`` over the projected columns keeps one
    row per position without the sort that ``dropDuplicates`` plans for
    string columns.
    """
    return lines.distinct()


def clean_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, value)`` with outer white space stripped; blanks dropped."""
    stripped = lines.select(*POSITION, strip_line(F.col("value")).alias("value"))
    return distinct_positions(stripped.where(F.col("value") != ""))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input row with ``outcome`` and the seven parsed fields (null unless parsed).

    Keeps the input's columns; does not remove repeated positions.  The
    classification ends in a generator, so filters on ``outcome`` stay above
    it and the regular expressions run once per line instead of being copied
    into a pushed-down filter.
    """
    stripped = strip_line(F.col("value"))
    with_text = lines.withColumn("_stripped", stripped).withColumn(
        "_matched", line_matches(F.col("_stripped"))
    )
    with_groups = with_text.withColumn(
        "_g", F.when(F.col("_matched"), line_groups(F.col("_stripped")))
    )
    g = F.col("_g")
    typed = with_groups.select(
        *lines.columns,
        "_stripped",
        "_matched",
        parse_time(g.getItem(0)).alias("_timestamp"),
        g.getItem(1).alias("_level"),
        g.getItem(2).alias("_service"),
        g.getItem(3).alias("_user_id"),
        g.getItem(4).alias("_ip_address"),
        g.getItem(5).try_cast("bigint").alias("_response_time"),
        g.getItem(6).alias("_message"),
    )
    outcome = (
        F.when(F.col("_stripped") == "", F.lit("blank"))
        .when(~F.col("_matched"), F.lit("no_match"))
        .when(F.col("_timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("_response_time").isNull(), F.lit("bad_response_time"))
        .otherwise(F.lit("parsed"))
    )
    with_outcome = typed.withColumn("_outcome", outcome)
    parsed = F.col("_outcome") == "parsed"
    result = F.struct(
        F.col("_outcome").alias("outcome"),
        *[F.when(parsed, F.col(f"_{name}")).alias(name) for name in PARSED_FIELDS],
    )
    return with_outcome.select(*lines.columns, F.inline(F.array(result)))


def parse_log_lines(lines: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per parsed line: its position and the seven typed fields."""
    position = position or POSITION
    parsed = classify_lines(lines).where(F.col("outcome") == "parsed")
    return distinct_positions(parsed.select(*position, *PARSED_FIELDS))


def rejected_lines(lines: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per non-blank line that does not parse: position, original value, reason."""
    position = position or POSITION
    rejected = classify_lines(lines).where(F.col("outcome").isin(*REJECT_REASONS))
    return distinct_positions(rejected.select(*position, "value", F.col("outcome").alias("reason")))


def line_accounting(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, and how many were blank, parsed or rejected by reason.

    ``lines = blank + parsed + no_match + bad_timestamp + bad_response_time``.
    """
    outcomes = distinct_positions(classify_lines(lines).select(*POSITION, "outcome"))
    return outcomes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES],
    )


def frequent_errors_from_lines(
    lines: DataFrame,
    as_of: dt.datetime | str,
    hours: float = 24,
    top_n: int = FREQUENT_ERRORS_TOP_N,
) -> DataFrame:
    """The most frequent error messages of the range, answered from raw lines.

    Only parsed error lines inside the range are de-duplicated and counted.
    """
    cutoff = lookback_cutoff(as_of, hours)
    candidates = classify_lines(lines).where(
        (F.col("outcome") == "parsed")
        & (F.col("timestamp") >= F.lit(cutoff))
        & is_error()
        & F.col("message").isNotNull()
    )
    messages = distinct_positions(candidates.select(*POSITION, "message"))
    counts = key_counts(messages, "message")
    return take_ranked(counts, [F.col("count").desc(), F.col("message").asc()], top_n)


def render_log_lines(records: DataFrame) -> DataFrame:
    """Records with all seven fields as text lines in the padded layout (``value``)."""
    complete = F.lit(True)
    for name in PARSED_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return records.where(complete).select(
        render_line(*[F.col(name) for name in PARSED_FIELDS]).alias("value")
    )
