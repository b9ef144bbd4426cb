"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import tempfile

from alertlens import cli


def test_runs_a_job_to_parquet(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/heatmap"
    cli.main(["run", "geo_heatmap", "--tables", f"{data_root}/sf0.001", "--out", out, "--show", "2"])
    written = spark.read.parquet(out)
    assert written.columns == ["cell_lat", "cell_lng", "prediction", "n"]
    assert written.count() > 0
    assert "cell_lat" in capsys.readouterr().out
