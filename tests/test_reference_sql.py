"""Every job with reference SQL returns exactly what the SQL states (DuckDB, small scale)."""

import pytest

from querela.jobs import cases, quality, reports, silver, star, steps
from querela.reference_sql import all_reference_sql
from tests.helpers import bag, duck

ALIASES = {"wide_table": "wide_table_job", "publish_marts": "publish_marts_job"}
SQL = all_reference_sql()


def _job(name):
    target = ALIASES.get(name, name)
    for module in (star, reports, quality, cases, silver, steps):
        if hasattr(module, target):
            return getattr(module, target)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_source, name):
    df = _job(name)(spark, small_source)
    got_cols, got = df.columns, bag(df.collect())
    cur = duck(small_source).execute(SQL[name])
    assert got_cols == [d[0] for d in cur.description]
    assert got == bag(cur.fetchall())
