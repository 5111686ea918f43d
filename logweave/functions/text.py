"""Text expressions: stripping, the line grammar and the padded line format.

All patterns are Java regular expressions evaluated inside the JVM, so lines
are parsed by whole-stage generated code rather than by Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a raw line: Unicode white space
# (``(?U)\s``) plus the information separators U+001C-U+001F, which is the set
# Python's ``str.strip()`` removes.  A leading byte-order mark U+FEFF goes too.
WHITE_SPACE_CLASS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = r"(?U)^\uFEFF?" + WHITE_SPACE_CLASS + r"*|" + WHITE_SPACE_CLASS + r"+\z"

# One word: Unicode letters, digits and underscore (Python's ``\w``).
_WORD = r"([\p{L}\p{N}_]+)"
_SPACE = WHITE_SPACE_CLASS + "+"

# The line grammar, matched from the start of the stripped line:
#   TIME | LEVEL    | SERVICE              | UserID: USER | IP: ADDRESS         | ResponseTime: Nms | Message: text
# Groups: 1 time text, 2 level, 3 service, 4 user id, 5 address, 6 latency
# digits, 7 message (the non-empty rest of the line, pipes included).
# ``(?d)`` makes ``.`` stop only at a line feed.
LINE_PATTERN = (
    r"(?Ud)^([\d: .-]+) \| "
    + _WORD
    + _SPACE
    + r"\| "
    + _WORD
    + _SPACE
    + r"\| UserID: "
    + _WORD
    + r" \| IP: ([\d.]+)"
    + _SPACE
    + r"\| ResponseTime: (\d+)ms \| Message: (.+)"
)

# Separator used to carry the seven groups of one match through a single
# ``regexp_replace``; the first six groups cannot contain it.
_FIELD_SEP = "\u0000"
_SPLIT_REPLACEMENT = _FIELD_SEP.join(f"${i}" for i in range(1, 8))

# The time text: a real date and time with 1 to 6 fraction digits; fields may
# have one digit and date and time may be separated by several spaces.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}$"
TIME_READ_FORMAT = "yyyy-M-d H:m:s.SSSSSS"

# Writing: time to the millisecond (cut, not rounded) and the padded layout.
TIME_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
RENDER_FORMAT = "%s | %-8s | %-20s | UserID: %s | IP: %-15s | ResponseTime: %dms | Message: %s"


def strip_line(value: Column) -> Column:
    """Remove a leading U+FEFF and outer white space; inner white space stays."""
    return F.regexp_replace(value, STRIP_PATTERN, "")


def line_matches(stripped: Column) -> Column:
    """True where a stripped line follows the grammar (dates not yet checked)."""
    return stripped.rlike(LINE_PATTERN)


def line_groups(stripped: Column) -> Column:
    """The seven captured groups of a matching line as ``array<string>``.

    One regular-expression pass rewrites the line to its groups joined by a
    separator; splitting with a limit of seven keeps the message whole even if
    it contains the separator.  Only meaningful where :func:`line_matches`.
    """
    rewritten = F.regexp_replace(stripped, LINE_PATTERN + r"(?s:.*)", _SPLIT_REPLACEMENT)
    return F.split(rewritten, _FIELD_SEP, 7)


def parse_time(text: Column) -> Column:
    """The time text as a UTC timestamp, or null when it is not a real time."""
    collapsed = F.regexp_replace(text, " +", " ")
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(collapsed, F.lit(TIME_READ_FORMAT)))


def render_line(
    timestamp: Column,
    level: Column,
    service: Column,
    user_id: Column,
    ip_address: Column,
    response_time: Column,
    message: Column,
) -> Column:
    """Format one record in the padded pipe-delimited line layout.

    Padding only adds spaces; longer values are never cut.
    """
    return F.format_string(
        RENDER_FORMAT,
        F.date_format(timestamp, TIME_WRITE_FORMAT),
        level,
        service,
        user_id,
        ip_address,
        response_time,
        message,
    )
