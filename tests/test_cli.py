"""The command-line entry point lists reports and runs one."""

import os
import tempfile

from actuaria.__main__ import main, report_names


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "sample_study:" in out and len(out.splitlines()) == len(report_names())


def test_run_writes_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "row_count")
    assert main(["row_count", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).collect()[0][0] == spark.read.parquet(f"{sf001}/claims.parquet").count()


def test_bad_usage():
    assert main(["no_such_report", "--tables", "x", "--out", "y"]) == 2
