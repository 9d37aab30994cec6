"""The command line lists jobs and runs one to Parquet."""

from querela.__main__ import available_jobs, main


def test_list_and_run(spark, small_source, workdir, capsys):
    jobs = available_jobs()
    assert {"company_scorecard", "sla_matrix", "wide_table", "clean_silver"} <= set(jobs)
    assert main(["list"]) == 0
    assert "sla_matrix" in capsys.readouterr().out
    out = f"{workdir}/sla"
    assert main(["run", "sla_matrix", "--source", small_source, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs["sla_matrix"](spark, small_source).count()
    assert main(["run", "no_such_job", "--source", small_source]) == 2
