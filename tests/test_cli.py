"""The command line lists the jobs and runs one."""

from reelstats.__main__ import job_names, main

from .conftest import table_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "refresh_all" in out and "genre_count" in out
    assert "refresh_all" in job_names() and "_publish" not in job_names()


def test_runs_a_job(spark, data_dir, capsys):
    assert main(["genre_count", table_dir(data_dir, "sf0.001")]) == 0
    assert "genre_count:" in capsys.readouterr().out
