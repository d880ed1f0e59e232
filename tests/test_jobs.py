"""The command-line jobs, run in-process on the small scale."""

from __future__ import annotations

from promolens import jobs


def test_prepare_and_report_jobs(spark, data_dir, scratch, capsys):
    folder = str(data_dir / "sf0.001")
    prepared = jobs.main(["prepare", folder, "--name", "campaigns_job_test"])
    assert prepared["rows"] == spark.table("campaigns_job_test").count()
    assert prepared["repeated_rows"] == prepared["joined_rows"] - prepared["rows"] >= 0
    out = str(scratch / "report")
    first = jobs.main(["report", prepared["path"], out])
    second = jobs.main(["report", prepared["path"], out])
    assert first["rows"] == second["rows"] > 0
    assert '"job": "report"' in capsys.readouterr().out
