"""The command line lists the jobs and runs one."""

from __future__ import annotations

from tallyhouse.__main__ import job_names, main


def test_lists_every_job_with_what_it_does(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(job_names())
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_runs_a_job_into_a_folder(spark, data_root, scratch):
    out = f"{scratch}/staff"
    assert main(["staff_by_country", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
