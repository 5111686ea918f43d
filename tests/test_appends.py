"""Lines rebuilt from appended chunks, batch and streaming, against a brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.operators.appends import chunk_pieces, complete_lines, lines_from_appends, rebuild_lines
from logweave.sources.tables import read_log_appends, table_path
from logweave.streaming.chunk_tail import PENDING_SCHEMA, POSITION_SCHEMA, placed_chunks, tail_step
from tests.compare import same_rows
from tests.conftest import tables_dir

SCHEMA = "source_file string, byte_offset long, appended_at timestamp, chunk string"


def brute_force_lines(rows):
    """Join each file's unique chunks in byte order and split complete lines."""
    files = {}
    for r in rows:
        files.setdefault(r[0], {})[r[1]] = r[3]
    out = []
    for name, chunks in files.items():
        content = "".join(chunks[o] for o in sorted(chunks))
        position = 0
        pieces = content.split("\n")
        for piece in pieces[:-1]:
            out.append((name, position, piece[:-1] if piece.endswith("\r") else piece))
            position += len(piece.encode("utf-8")) + 1
    return out


def chunked(name, text, cuts, start=dt.datetime(2026, 3, 1)):
    """Split ``text`` at character positions ``cuts`` into appended chunks."""
    rows, offset, prev = [], 0, 0
    for i, cut in enumerate([*cuts, len(text)]):
        part = text[prev:cut]
        rows.append((name, offset, start + dt.timedelta(seconds=i), part))
        offset += len(part.encode("utf-8"))
        prev = cut
    return rows


# Made-up file contents for the test: lines split across chunks at awkward
# places, CRLF endings, non-ASCII text, blank lines and an unfinished tail.
TEXT_A = "first line\r\nsecond é line\n\nthird line spanning many chunks\nunfinished"
TEXT_B = "\nalpha\nbeta\r\n"


@pytest.mark.parametrize("cuts", [[], [3], [11, 12], [5, 20, 21, 30, 40, 41, 42], list(range(1, len(TEXT_A)))])
def test_batch_rebuild_matches_brute_force(spark, cuts):
    rows = chunked("a", TEXT_A, cuts) + chunked("b", TEXT_B, [1, 7])
    rows = rows + rows[:2]
    got = lines_from_appends(spark.createDataFrame(rows, SCHEMA)).collect()
    ok, diff = same_rows(got, brute_force_lines(rows))
    assert ok, diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_rebuild_on_tables(spark, folder):
    appends = read_log_appends(spark, table_path(tables_dir(folder), "log_appends"))
    got = lines_from_appends(appends).collect()
    expected = brute_force_lines([tuple(r) for r in appends.collect()])
    assert expected
    ok, diff = same_rows(got, expected)
    assert ok, diff


def _land(spark, rows, landing):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _stages_run(spark, group, action):
    """What ``action`` returns, and how many stages had to run for it."""
    spark.sparkContext.setJobGroup(group, group)
    result = action()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    infos = [tracker.getStageInfo(s) for s in stages]
    return result, sum(1 for info in infos if info and info.numCompletedTasks)


def test_batch_state_and_lines_come_from_one_rebuild(spark, tmp_path):
    rows = chunked("a", TEXT_A, [5, 20, 21, 30, 40, 41, 42]) + chunked("b", TEXT_B, [1, 7])
    with tail_step(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "state"), 0) as lines:
        # The state is written, so the lines are there: reading them shuffles nothing again.
        got, stages = _stages_run(spark, "tailed-lines", lambda: [tuple(r) for r in lines.collect()])
    assert stages == 1
    ok, diff = same_rows(got, brute_force_lines(rows))
    assert ok, diff


def test_lines_are_rebuilt_from_kept_pieces(spark):
    rows = chunked("a", TEXT_A, [5, 20, 21, 30, 40, 41, 42]) + chunked("b", TEXT_B, [1, 7])
    pieces = chunk_pieces(spark.createDataFrame(rows, SCHEMA)).persist()
    try:
        pieces.count()
        lines = complete_lines(rebuild_lines(pieces))
        got, stages = _stages_run(spark, "kept-pieces", lambda: [tuple(r) for r in lines.collect()])
    finally:
        pieces.unpersist()
    # Only lines across chunks are grouped; no chunk is split or placed again.
    assert stages <= 2
    ok, diff = same_rows(got, brute_force_lines(rows))
    assert ok, diff


def test_a_batch_keeps_nothing_after_its_lines_are_written(spark, tmp_path):
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before = set(kept())
    with tail_step(spark.createDataFrame(chunked("a", TEXT_A, [5, 20]), SCHEMA), str(tmp_path / "state"), 0) as lines:
        lines.count()
        assert set(kept()) > before
    assert set(kept()) <= before


def test_chunk_texts_are_grouped_once_to_drop_repeats(spark, tmp_path):
    def stored(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    chunks = stored("chunks", chunked("a", TEXT_A, [5, 20]), SCHEMA)
    pending = stored("pending", [("b", 0, "half a ")], PENDING_SCHEMA)
    positions = stored("positions", [("b", 7, 0, dt.datetime(2026, 3, 1))], POSITION_SCHEMA)
    plan = placed_chunks(chunks, pending, positions)._jdf.queryExecution().executedPlan().toString()
    by_text = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "chunk#" in line]
    assert len(by_text) == 1


def test_state_keeps_quiet_files_and_chunks_ahead_of_a_gap(spark, tmp_path):
    a = chunked("a", TEXT_A, [5, 20, 40])
    b = chunked("b", TEXT_B, [3, 7])
    c = chunked("c", TEXT_A, [15, 30])
    batches = [
        [a[0], b[0], c[1], c[1]],  # "c" starts with a gap
        [a[1], a[0]],  # "b" and "c" are quiet; a chunk of "a" comes again
        [a[2], a[3], b[1], b[2], c[0], c[2]],
    ]
    got = []
    for batch_id, rows in enumerate(batches):
        with tail_step(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "state"), batch_id) as lines:
            got += [tuple(r) for r in lines.collect()]
    ok, diff = same_rows(got, brute_force_lines(a + b + c))
    assert ok, diff
