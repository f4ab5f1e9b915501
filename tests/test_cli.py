"""The command-line runner."""

from aqspark.__main__ import _job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "city_ranking" in out and "harvest_readings" in out
    assert "build_models" in _job_names() and "_star" not in _job_names()


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "ranking")
    assert main(["city_ranking", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
