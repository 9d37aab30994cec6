"""Physical plans: pruned scans, broadcast lookups, no Python in hot paths,
no single-task ordering of fact-sized data."""

import re

from querela.plans import reports
from querela.plans.star import StarBuilder
from querela.sources.tables import complaint_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns_and_stay_in_jvm(spark, small_source):
    rows = complaint_rows(spark, small_source)
    plan = _plan(reports.company_ranking(rows))
    assert "ReadSchema: struct<company:string,opened_at:string>" in plan
    for name in ("sla_matrix", "monthly_trend", "days_to_close", "problem_share", "open_backlog_by_month"):
        text = _plan(getattr(reports, name)(rows))
        assert "EvalPython" not in text, name


def test_fact_lookups_broadcast_and_numbering_is_distributed(spark, small_source):
    builder = StarBuilder(complaint_rows(spark, small_source))
    lookups = re.findall(r"BroadcastHashJoin .*LeftOuter, BuildRight", _plan(builder.fact_keys()))
    assert len(lookups) == 4
    # Fact rows are ordered inside ranges of src_order; only the small table of range sizes is ordered as a whole.
    rows = [line for line in _plan(builder.fact).splitlines() if "Window [row_number()" in line]
    assert rows and all(re.search(r"\], \[_range#\d+L?\], \[", line) for line in rows)
    builder.release()


PYTHON_ALLOWED = {"conform_companies", "conform_locations", "conformed_company_scorecard", "company_segment_volume",
                  "complaints_per_capita"}


def test_no_job_pairs_rows_or_runs_python_outside_name_matching(spark, small_source):
    import inspect

    from querela.jobs import quality, reports, silver, star, steps

    checked = 0
    for module in (star, reports, quality, silver, steps):
        for name, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")):
                continue
            if list(inspect.signature(fn).parameters) != ["spark", "source_dir"]:
                continue
            plan = _plan(fn(spark, small_source))
            assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
            if name not in PYTHON_ALLOWED:
                assert "EvalPython" not in plan, name
            checked += 1
    assert checked >= 70
