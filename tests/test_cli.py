"""The command line runs the batch jobs end to end."""

from __future__ import annotations

import glob
import os

from logweave.__main__ import main
from tests.conftest import tables_dir


def test_report_export_ingest_and_compact(spark, tmp_path, capsys):
    tables = tables_dir("sf0.001")
    assert main(["report", tables, "--as-of", "2026-03-08T00:00:00", "--out", str(tmp_path / "reports")]) == 0
    assert os.path.isfile(tmp_path / "reports" / "report_20260308_000000.json")
    assert main(["export", tables, str(tmp_path / "csv"), "--as-of", "2026-03-08T00:00:00"]) == 0
    count = int(capsys.readouterr().out.strip().splitlines()[-1])
    assert count > 0
    lines = os.path.join(tables, "log_lines.parquet")
    assert main(["ingest", lines, str(tmp_path / "store"), str(tmp_path / "q"), "--batch-id", "b1"]) == 0
    assert "written=" in capsys.readouterr().out
    assert main(["compact", str(tmp_path / "store"), str(tmp_path / "compacted")]) == 0
    assert glob.glob(str(tmp_path / "compacted" / "log_date=*" / "ingest_batch=*" / "*.parquet"))


def test_dashboard_prints_every_panel(spark, capsys):
    assert main(["dashboard", tables_dir("sf0.001"), "--as-of", "2026-03-08T00:00:00", "--hours", "24"]) == 0
    out = capsys.readouterr().out
    for name in ("kpis", "level_share", "log_volume", "top_services", "response_time_histogram",
                 "frequent_errors", "errors_by_service", "recent_logs"):
        assert f"== {name}" in out
