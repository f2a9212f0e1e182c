"""The command line runs a refresh and a report end to end."""

from __future__ import annotations

import os
import subprocess
import sys

from .conftest import ROOT, data_dir


def test_refresh_then_report(tmp_path):
    env = dict(os.environ, PYTHONPATH=ROOT)
    wh = str(tmp_path / "wh")
    refresh = subprocess.run(
        [sys.executable, "-m", "storefront", "refresh", data_dir("sf0.001"), wh,
         "--run-id", "cli1", "--as-of", "2026-02-01T00:00:00"],
        env=env, capture_output=True, text=True, timeout=600)
    assert refresh.returncode == 0, refresh.stderr[-2000:]
    assert refresh.stdout.count("SUCCESS") == 35
    report = subprocess.run(
        [sys.executable, "-m", "storefront", "report", "sales_control_totals", wh,
         "--run-id", "cli1", "--output", str(tmp_path / "out")],
        env=env, capture_output=True, text=True, timeout=600)
    assert report.returncode == 0, report.stderr[-2000:]
    assert os.path.exists(tmp_path / "out" / "_SUCCESS")
