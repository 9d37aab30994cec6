"""Reference SQL (DuckDB) for the star schema, the wide table and the marts."""

from __future__ import annotations

from querela.sql_rules import answered, day, key, mean, number, opened, pct

_STATUS = "status, evaluation, channel, contacted_company, answered"
_LOCATION = "region_name, state, city"
_PROBLEM = "area, subject, problem, problem_group, classifier_code"


def _numbered(cols: str, key_name: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS {key_name}, {cols} FROM "
            f"(SELECT {cols}, min(src_order) AS first_seen FROM complaint_rows GROUP BY {cols})")


DIM_COMPANY_CTE = (
    "SELECT CAST(row_number() OVER (ORDER BY f.first_seen) AS BIGINT) AS company_id, f.company, r.manager "
    "FROM (SELECT company, min(src_order) AS first_seen FROM complaint_rows GROUP BY company) f "
    "JOIN complaint_rows r ON r.src_order = f.first_seen")
DIM_STATUS_CTE = _numbered(_STATUS, "status_id")
DIM_LOCATION_CTE = _numbered(_LOCATION, "location_id")
DIM_PROBLEM_CTE = _numbered(_PROBLEM, "problem_id")
DIM_CALENDAR_CTE = (
    f"SELECT {key('dt')} AS date_key, strftime(dt, '%Y-%m-%d') AS full_date, CAST(day(dt) AS BIGINT) AS day, "
    f"CAST(month(dt) AS BIGINT) AS month, CAST(year(dt) AS BIGINT) AS year FROM "
    f"(SELECT {day('opened_at')} AS dt FROM complaint_rows UNION SELECT {day('closed_at')} FROM complaint_rows) "
    f"WHERE dt IS NOT NULL")


def _null_safe(a: str, b: str, cols: str) -> str:
    return " AND ".join(f"{a}.{c.strip()} IS NOT DISTINCT FROM {b}.{c.strip()}" for c in cols.split(","))


FACT_CTE = (
    "SELECT CAST(row_number() OVER (ORDER BY r.src_order) AS BIGINT) AS complaint_id, c.company_id, s.status_id, "
    f"l.location_id, p.problem_id, coalesce({key(day('r.opened_at'))}, -1) AS opened_key, "
    f"coalesce({key(day('r.closed_at'))}, -1) AS closed_key, r.review_days, r.response_deadline, r.rating, "
    "r.response_days FROM complaint_rows r "
    f"LEFT JOIN ({DIM_COMPANY_CTE}) c ON r.company IS NOT DISTINCT FROM c.company "
    f"LEFT JOIN ({DIM_STATUS_CTE}) s ON {_null_safe('r', 's', _STATUS)} "
    f"LEFT JOIN ({DIM_LOCATION_CTE}) l ON {_null_safe('r', 'l', _LOCATION)} "
    f"LEFT JOIN ({DIM_PROBLEM_CTE}) p ON {_null_safe('r', 'p', _PROBLEM)}")

DIM_COMPANY_SQL = DIM_COMPANY_CTE
DIM_STATUS_SQL = DIM_STATUS_CTE
DIM_LOCATION_SQL = DIM_LOCATION_CTE
DIM_PROBLEM_SQL = DIM_PROBLEM_CTE
DIM_CALENDAR_SQL = DIM_CALENDAR_CTE
FACT_COMPLAINTS_SQL = FACT_CTE

WIDE_TABLE_SQL = f"""
WITH f AS ({FACT_CTE}), c AS ({DIM_COMPANY_CTE}), s AS ({DIM_STATUS_CTE}), l AS ({DIM_LOCATION_CTE}),
     p AS ({DIM_PROBLEM_CTE}), cal AS ({DIM_CALENDAR_CTE})
SELECT f.*, c.company, c.manager, s.status, s.evaluation, s.channel, s.contacted_company, s.answered,
       l.region_name, l.state, l.city, p.area, p.subject, p.problem, p.problem_group, p.classifier_code,
       o.full_date AS opened_date, o.day AS opened_day, o.month AS opened_month, o.year AS opened_year,
       x.full_date AS closed_date, x.day AS closed_day, x.month AS closed_month, x.year AS closed_year
FROM f LEFT JOIN c USING (company_id) LEFT JOIN s USING (status_id) LEFT JOIN l USING (location_id)
LEFT JOIN p USING (problem_id) LEFT JOIN cal o ON f.opened_key = o.date_key LEFT JOIN cal x ON f.closed_key = x.date_key
"""

# Marts stated directly over the rows: the star's inner joins keep exactly
# the rows with an opening date, and labels come back unchanged.
COMPANY_SCORECARD_SQL = f"""
WITH r AS ({opened()})
SELECT company, oy AS opened_year, om AS opened_month, count(*) AS complaints,
       {mean(number('response_days'))} AS avg_response_days,
       {pct(f"count(*) FILTER (WHERE {answered()})", 'count(*)')} AS response_rate_pct
FROM r GROUP BY company, oy, om
"""

ROOT_CAUSE_SQL = f"""
WITH r AS ({opened()})
SELECT oy AS opened_year, om AS opened_month, problem, count(*) AS complaints,
       {mean(number('response_days'))} AS avg_response_days,
       {pct(f"count(*) FILTER (WHERE {answered()})", 'count(*)')} AS response_rate_pct
FROM r GROUP BY oy, om, problem
"""

PROBLEM_RANKING_SQL = f"""
WITH r AS ({opened()}), m AS (SELECT oy, om, problem, count(*) AS complaints FROM r GROUP BY oy, om, problem)
SELECT oy AS opened_year, om AS opened_month, problem, complaints,
       CAST(row_number() OVER (PARTITION BY oy, om ORDER BY complaints DESC, problem ASC NULLS LAST) AS BIGINT)
         AS rank_in_month
FROM m
"""

SCORECARD_PREVIEW_SQL = f"""
WITH s AS ({COMPANY_SCORECARD_SQL})
SELECT CAST(row_number() OVER (ORDER BY opened_year DESC, opened_month ASC, complaints DESC,
                                      company ASC NULLS LAST) AS BIGINT) AS position, *
FROM s ORDER BY position LIMIT 15
"""

STAR_INTEGRITY_CHECKS_SQL = """
SELECT * FROM (VALUES
  ('dim_company', 'company_id', 'unique', 0::BIGINT), ('dim_status', 'status_id', 'unique', 0::BIGINT),
  ('dim_location', 'location_id', 'unique', 0::BIGINT), ('dim_problem', 'problem_id', 'unique', 0::BIGINT),
  ('dim_calendar', 'date_key', 'unique', 0::BIGINT),
  ('fact_complaints', 'complaint_id', 'not_null', 0::BIGINT), ('fact_complaints', 'company_id', 'not_null', 0::BIGINT),
  ('fact_complaints', 'status_id', 'not_null', 0::BIGINT), ('fact_complaints', 'location_id', 'not_null', 0::BIGINT),
  ('fact_complaints', 'problem_id', 'not_null', 0::BIGINT), ('fact_complaints', 'opened_key', 'not_null', 0::BIGINT),
  ('fact_complaints', 'closed_key', 'not_null', 0::BIGINT)
) AS t(table_name, column_name, rule, violations)
"""


def star_counts(source: str = "complaint_rows") -> str:
    """(table_name, row_count) of a star built from ``source`` rows."""
    def distinct(cols: str) -> str:
        return f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {source}))"
    days = (f"(SELECT count(*) FROM (SELECT {day('opened_at')} AS d FROM {source} UNION "
            f"SELECT {day('closed_at')} FROM {source}) WHERE d IS NOT NULL)")
    return f"""
SELECT * FROM (VALUES ('dim_company', {distinct('company')}), ('dim_status', {distinct(_STATUS)}),
  ('dim_location', {distinct(_LOCATION)}), ('dim_problem', {distinct(_PROBLEM)}), ('dim_calendar', {days}),
  ('fact_complaints', (SELECT count(*) FROM {source}))) AS t(table_name, row_count)
"""


BUILD_STAR_SCHEMA_SQL = star_counts()

PUBLISH_MARTS_SQL = f"""
WITH r AS ({opened()})
SELECT * FROM (VALUES
  ('company_scorecard', (SELECT count(*) FROM (SELECT DISTINCT company, oy, om FROM r))),
  ('root_cause', (SELECT count(*) FROM (SELECT DISTINCT oy, om, problem FROM r))),
  ('problem_ranking', (SELECT count(*) FROM (SELECT DISTINCT oy, om, problem FROM r)))) AS t(view_name, row_count)
"""

PARTITIONED_SILVER_WRITE_SQL = f"""
SELECT CAST(year({day('opened_at')}) AS BIGINT) AS opened_year, CAST(month({day('opened_at')}) AS BIGINT) AS opened_month,
       count(*) AS row_count
FROM complaint_rows GROUP BY ALL
"""
