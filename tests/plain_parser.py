"""A plain-Python statement of the line grammar, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

LINE = re.compile(
    r"^([\d: .-]+) \| (\w+)\s+\| (\w+)\s+\| UserID: (\w+) \| IP: ([\d.]+)\s+\| "
    r"ResponseTime: (\d+)ms \| Message: (.+)"
)
MAX_LONG = 2**63 - 1


def strip(value: str) -> str:
    if value.startswith("﻿"):
        value = value[1:]
    return value.strip()


def classify(value: str):
    """(outcome, fields) for one raw line; fields only when parsed."""
    text = strip(value)
    if text == "":
        return "blank", None
    m = LINE.match(text)
    if not m:
        return "no_match", None
    try:
        ts = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return "bad_timestamp", None
    rt = int(m.group(6))
    if rt > MAX_LONG:
        return "bad_response_time", None
    return "parsed", (ts, m.group(2), m.group(3), m.group(4), m.group(5), rt, m.group(7))
