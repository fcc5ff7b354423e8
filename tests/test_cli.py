"""The command line runs a job over a table folder and writes its rows."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_cli_writes_job_rows(spark, data_root):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = f"{scratch}/bursts"
    base = os.path.join(data_root, "sf0.001")
    result = subprocess.run(
        [sys.executable, "-m", "logweave", "code_request_bursts", base, "--param", "limit=0",
         "--out", out, "--master", "local[2]", "--checkpoint-dir", f"{scratch}/ck"],
        cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.requests > 0 for r in rows)
