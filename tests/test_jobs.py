"""The job registry names every job once and each takes (spark, data_dir)."""

import inspect

from fleetstar.jobs import JOBS


def test_every_job_takes_spark_and_a_folder():
    assert len(JOBS) == len(set(JOBS)) >= 60
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from fleetstar.__main__ import main

    assert main(["status_funnel", sf0001, "--show", "3"]) == 0
    assert "status_name" in capsys.readouterr().out
