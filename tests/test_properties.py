"""Property tests: rendering and parsing agree, histograms keep every value."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.operators import lines as line_ops
from logweave.operators import metrics
from logweave.schema import LOG_RECORD_SCHEMA

UTC = dt.timezone.utc
# Generated, made-up field values for the round trip.
word = st.text(alphabet=st.sampled_from("abcXYZ019_éÜ"), min_size=1, max_size=22)
address = st.text(alphabet="0123456789.", min_size=1, max_size=17)
message = st.text(alphabet=st.sampled_from("abc |:é-_.!0"), min_size=1, max_size=40).filter(
    lambda m: m.strip() == m
)
moment = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000, tzinfo=UTC)
)
record = st.tuples(moment, word, word, word, address, st.integers(0, 2**63 - 1), message)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=20))
def test_rendered_records_parse_back(spark, records):
    rows = [(*r, r[0], r[0].date()) for r in records]
    frame = spark.createDataFrame(rows, LOG_RECORD_SCHEMA)
    lines = line_ops.render_log_lines(frame).selectExpr("'f' AS source_file", "monotonically_increasing_id() AS line_no", "value")
    parsed = line_ops.classify_lines(lines).collect()
    assert all(p.outcome == "parsed" for p in parsed)
    got = sorted((p.timestamp.replace(tzinfo=UTC), p.level, p.service, p.user_id, p.ip_address, p.response_time, p.message) for p in parsed)
    assert got == sorted(records)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), min_size=1, max_size=60))
def test_histogram_keeps_every_value_in_at_most_30_bins(spark, values):
    t = dt.datetime(2026, 3, 8, tzinfo=UTC)
    rows = [(t, "INFO", "s", "u", "ip", v, "m", t, t.date()) for v in values]
    bins = metrics.response_time_histogram(spark.createDataFrame(rows, LOG_RECORD_SCHEMA)).collect()
    present = [v for v in values if v is not None]
    assert sum(b["count"] for b in bins) == len(present)
    assert len(bins) <= 30
    for v in present:
        assert sum(1 for b in bins if b.bin_start <= v < b.bin_end) == 1
