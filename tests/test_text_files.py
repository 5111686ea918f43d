"""Ingest from plain text log files, batch and streaming."""

from __future__ import annotations

import os

from logweave.plans.ingest import TEXT_POSITION, ingest_text_files, ingested_schema
from logweave.sources.store import read_batches
from logweave.streaming.common import wait
from logweave.streaming.ingest import start_text_ingest

GOOD = (
    "2026-03-01 10:00:00.123 | ERROR    | AuthService          | UserID: USER_1 | "
    "IP: 10.0.0.1        | ResponseTime: 120ms | Message: token rejected"
)
# Made-up file content for the test: a CRLF line, a blank line, a line with a
# bad date, an unparseable line and the same good line twice.
CONTENT = "\r\n".join([GOOD, "", GOOD.replace("03-01", "02-30"), "not a log line", GOOD]) + "\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_batch_text_ingest_keeps_equal_lines(spark, tmp_path):
    _write(str(tmp_path / "in"), "app.log", CONTENT)
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "q")
    result = ingest_text_files(spark, [str(tmp_path / "in")], store, quarantine, "b1")
    assert (result.written, result.rejected) == (2, 2)
    again = ingest_text_files(spark, [str(tmp_path / "in")], store, quarantine, "b1")
    assert again.written == 2
    rows = read_batches(spark, store, ingested_schema(TEXT_POSITION)).collect()
    assert len(rows) == 2 and {r.message for r in rows} == {"token rejected"}
    assert all(r.source_file.endswith("app.log") for r in rows)


def test_stream_text_ingest_reads_each_file_once(spark, tmp_path):
    text, store, q, ckpt = (str(tmp_path / n) for n in ("in", "store", "q", "ckpt"))
    _write(text, "a.log", CONTENT)
    wait(start_text_ingest(spark, text, store, q, ckpt, available_now=True, path_glob="*.log"))
    _write(text, "b.log", GOOD + "\n")
    _write(text, "ignored.tmp", GOOD + "\n")
    wait(start_text_ingest(spark, text, store, q, ckpt, available_now=True, path_glob="*.log"))
    rows = read_batches(spark, store, ingested_schema(TEXT_POSITION)).collect()
    assert sorted(os.path.basename(r.source_file) for r in rows) == ["a.log", "a.log", "b.log"]


def test_invalid_utf8_is_replaced_not_fatal(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up bytes for the test: a good line and a line with a broken UTF-8 sequence.
    (folder / "bad.log").write_bytes(GOOD.encode("utf-8") + b"\n" + GOOD.replace("token rejected", "bad").encode("utf-8")[:-3] + b"\xff\xfe\n")
    result = ingest_text_files(spark, [str(folder)], str(tmp_path / "store"), str(tmp_path / "q"), "b1")
    assert result.written == 2
    rows = read_batches(spark, str(tmp_path / "store"), ingested_schema(TEXT_POSITION)).collect()
    assert any("�" in r.message for r in rows)
