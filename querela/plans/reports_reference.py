"""Reference SQL (DuckDB) for the dashboard and analysis reports."""

from __future__ import annotations

from querela.sql_rules import answered, day, key, mean, number, opened, pct, ratio

_ANS = f"count(*) FILTER (WHERE {answered()})"
_RD = number("response_days")
_MEASURES = f"count(*) AS complaints, {mean(_RD)} AS avg_response_days, {pct(_ANS, 'count(*)')} AS response_rate_pct"

TOTAL_VOLUME_SQL = "SELECT count(*) AS complaints FROM complaint_rows"

MONTHLY_TREND_SQL = f"""
WITH r AS ({opened()}) SELECT oy AS opened_year, om AS opened_month, count(*) AS complaints FROM r GROUP BY oy, om
"""

VOLUME_BY_COMPANY_SQL = "SELECT company, count(*) AS complaints FROM complaint_rows GROUP BY company"

TOP_PROBLEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, problem ASC NULLS LAST) AS BIGINT) AS position, problem, complaints
FROM (SELECT problem, count(*) AS complaints FROM complaint_rows GROUP BY problem)
ORDER BY position LIMIT 5
"""

SLA_MATRIX_SQL = f"SELECT problem, {_MEASURES} FROM complaint_rows GROUP BY problem"

OVERALL_SLA_SQL = f"""
SELECT count(*) AS complaints, {mean(_RD, 2)} AS avg_response_days, {pct(_ANS, 'count(*)')} AS response_rate_pct
FROM complaint_rows
"""

PROBLEM_SHARE_SQL = f"""
WITH r AS ({opened()}), m AS (SELECT oy, om, problem, count(*) AS complaints FROM r GROUP BY oy, om, problem)
SELECT oy AS opened_year, om AS opened_month, problem, complaints,
       {pct('complaints', 'sum(complaints) OVER (PARTITION BY oy, om)', 2)} AS share_pct,
       CAST(row_number() OVER (PARTITION BY oy, om ORDER BY complaints DESC, problem ASC NULLS LAST) AS BIGINT)
         AS rank_in_month
FROM m
"""

PROBLEMS_BY_LOCATION_SQL = f"""
SELECT state, problem, count(*) AS complaints, {mean(_RD)} AS avg_response_days FROM complaint_rows GROUP BY state, problem
"""

COMPANY_MONTH_ROLLUP_SQL = f"""
WITH r AS ({opened()})
SELECT 'month' AS level, company, oy AS opened_year, om AS opened_month, count(*) AS complaints FROM r GROUP BY company, oy, om
UNION ALL SELECT 'year', company, oy, NULL, count(*) FROM r GROUP BY company, oy
UNION ALL SELECT 'company', company, NULL, NULL, count(*) FROM r GROUP BY company
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*) FROM r
"""

CHANNEL_MIX_SQL = f"""
WITH c AS (SELECT company, channel, count(*) AS complaints FROM complaint_rows GROUP BY company, channel)
SELECT company, channel, complaints, {pct('complaints', 'sum(complaints) OVER (PARTITION BY company)')} AS share_pct FROM c
"""

_MONTHLY = f"""
WITH r AS ({opened()}), m AS (SELECT company, oy, om, count(*) AS complaints, oy * 12 + om - 1 AS mi FROM r GROUP BY company, oy, om)
"""

ROLLING_THREE_MONTH_VOLUME_SQL = _MONTHLY + """
SELECT a.company, a.oy AS opened_year, a.om AS opened_month, a.complaints,
       CAST((SELECT sum(b.complaints) FROM m b WHERE b.company IS NOT DISTINCT FROM a.company
             AND b.mi BETWEEN a.mi - 2 AND a.mi) AS BIGINT) AS rolling_3m
FROM m a
"""

MONTH_OVER_MONTH_CHANGE_SQL = _MONTHLY + f"""
, j AS (SELECT a.company, a.oy, a.om, a.complaints, coalesce(b.complaints, 0) AS prev
        FROM m a LEFT JOIN m b ON b.company IS NOT DISTINCT FROM a.company AND b.mi = a.mi - 1)
SELECT company, oy AS opened_year, om AS opened_month, complaints, CAST(prev AS BIGINT) AS prev_complaints,
       {ratio('complaints - prev', 'prev', 100, 1)} AS change_pct
FROM j
"""

YEAR_OVER_YEAR_BY_COMPANY_SQL = f"""
WITH r AS ({opened()}), y AS (SELECT company, oy, count(*) AS complaints FROM r GROUP BY company, oy),
j AS (SELECT a.company, a.oy, a.complaints, coalesce(b.complaints, 0) AS prev
      FROM y a LEFT JOIN y b ON b.company IS NOT DISTINCT FROM a.company AND b.oy = a.oy - 1)
SELECT company, oy AS opened_year, complaints, CAST(prev AS BIGINT) AS prev_year_complaints,
       {ratio('complaints - prev', 'prev', 100, 1)} AS change_pct
FROM j
"""

PROBLEM_RANK_MOVEMENT_SQL = f"""
WITH r AS ({opened()}), m AS (SELECT oy, om, problem, count(*) AS complaints FROM r GROUP BY oy, om, problem),
k AS (SELECT oy, om, problem, oy * 12 + om - 1 AS mi,
             row_number() OVER (PARTITION BY oy, om ORDER BY complaints DESC, problem ASC NULLS LAST) AS rk FROM m)
SELECT a.oy AS opened_year, a.om AS opened_month, a.problem, CAST(a.rk AS BIGINT) AS rank_in_month,
       CAST(b.rk AS BIGINT) AS prev_rank, CAST(b.rk - a.rk AS BIGINT) AS movement
FROM k a LEFT JOIN k b ON b.problem IS NOT DISTINCT FROM a.problem AND b.mi = a.mi - 1
"""

TOP_PROBLEM_PER_COMPANY_SQL = f"""
WITH c AS (SELECT company, problem, count(*) AS complaints FROM complaint_rows GROUP BY company, problem),
k AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY complaints DESC, problem ASC NULLS LAST) AS pos,
             sum(complaints) OVER (PARTITION BY company) AS total FROM c)
SELECT company, problem, complaints, {pct('complaints', 'total')} AS share_pct FROM k WHERE pos = 1
"""

PARETO_PROBLEMS_SQL = f"""
WITH c AS (SELECT problem, count(*) AS complaints FROM complaint_rows GROUP BY problem),
k AS (SELECT problem, complaints,
             row_number() OVER (ORDER BY complaints DESC, problem ASC NULLS LAST) AS position,
             sum(complaints) OVER (ORDER BY complaints DESC, problem ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(complaints) OVER () AS total FROM c)
SELECT CAST(position AS BIGINT) AS position, problem, complaints, {pct('cum', 'total', 2)} AS cumulative_pct
FROM k WHERE (cum - complaints) * 100 < total * 80
"""

PROBLEMS_BY_STATE_RANK_SQL = """
WITH c AS (SELECT state, problem, count(*) AS complaints FROM complaint_rows GROUP BY state, problem),
k AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY complaints DESC, problem ASC NULLS LAST) AS position FROM c)
SELECT state, CAST(position AS BIGINT) AS position, problem, complaints FROM k WHERE position <= 3
"""

MONTHLY_SEASONALITY_INDEX_SQL = f"""
WITH r AS ({opened()}), m AS (SELECT om, count(*) AS complaints FROM r GROUP BY om)
SELECT om AS opened_month, complaints, {ratio('complaints', 'sum(complaints) OVER ()', 12, 3)} AS seasonality_index FROM m
"""

RESPONSE_TIME_HISTOGRAM_SQL = f"""
WITH v AS (SELECT company, {_RD} AS v FROM complaint_rows)
SELECT company, CASE WHEN v IS NULL THEN 'unknown' WHEN v < 0 THEN '<0' WHEN v < 1 THEN '0' WHEN v < 3 THEN '1-2'
                     WHEN v < 6 THEN '3-5' WHEN v < 11 THEN '6-10' WHEN v < 21 THEN '11-20' ELSE '21+' END AS bucket,
       count(*) AS complaints
FROM v GROUP BY ALL
"""

DAYS_TO_CLOSE_SQL = f"""
WITH r AS (SELECT *, {day('closed_at')} AS cd FROM ({opened()}))
SELECT company, oy AS opened_year, om AS opened_month, count(*) FILTER (WHERE cd >= od) AS closed,
       {mean("CASE WHEN cd >= od THEN datediff('day', od, cd) END")} AS avg_days_to_close,
       count(*) FILTER (WHERE cd < od) AS invalid
FROM r GROUP BY company, oy, om
"""

DEADLINE_COMPLIANCE_SQL = f"""
WITH r AS (SELECT company, {day('closed_at')} AS cd, {day('response_deadline')} AS dd FROM complaint_rows)
SELECT company, count(*) AS measured, count(*) FILTER (WHERE cd <= dd) AS on_time,
       {pct('count(*) FILTER (WHERE cd <= dd)', 'count(*)')} AS on_time_pct
FROM r WHERE cd IS NOT NULL AND dd IS NOT NULL GROUP BY company
"""

PROBLEM_GROUP_SCORECARD_SQL = f"""
WITH r AS ({opened()}) SELECT oy AS opened_year, om AS opened_month, problem_group, {_MEASURES} FROM r GROUP BY oy, om, problem_group
"""

REGION_SCORECARD_SQL = f"""
WITH r AS ({opened()}) SELECT region_name, oy AS opened_year, {_MEASURES} FROM r GROUP BY region_name, oy
"""

OPEN_OVERDUE_COMPLAINTS_SQL = f"""
WITH a AS (SELECT CAST(max(loaded_at) AS DATE) AS as_of FROM complaint_rows),
r AS (SELECT src_order, protocol, company, answered, {day('closed_at')} AS cd, {day('response_deadline')} AS dd FROM complaint_rows)
SELECT src_order, protocol, company, dd AS deadline_date, CAST(datediff('day', dd, a.as_of) AS BIGINT) AS days_overdue
FROM r, a WHERE cd IS NULL AND NOT {answered()} AND dd < a.as_of
"""

COMPANY_RANKING_SQL = f"""
WITH r AS ({opened()}), m AS (SELECT oy, om, company, count(*) AS complaints FROM r GROUP BY oy, om, company)
SELECT oy AS opened_year, om AS opened_month, company, complaints,
       CAST(row_number() OVER (PARTITION BY oy, om ORDER BY complaints DESC, company ASC NULLS LAST) AS BIGINT) AS rank_in_month,
       {pct('complaints', 'sum(complaints) OVER (PARTITION BY oy, om)', 2)} AS share_pct
FROM m
"""

PROBLEM_HIERARCHY_ROLLUP_SQL = """
SELECT 'problem' AS level, area, subject, problem_group, problem, count(*) AS complaints
  FROM complaint_rows GROUP BY area, subject, problem_group, problem
UNION ALL SELECT 'group', area, subject, problem_group, NULL, count(*) FROM complaint_rows GROUP BY area, subject, problem_group
UNION ALL SELECT 'subject', area, subject, NULL, NULL, count(*) FROM complaint_rows GROUP BY area, subject
UNION ALL SELECT 'area', area, NULL, NULL, NULL, count(*) FROM complaint_rows GROUP BY area
"""

RATING_SCORECARD_SQL = f"""
WITH r AS ({opened()})
SELECT company, oy AS opened_year, om AS opened_month, count(*) AS complaints,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
       {mean('CASE WHEN rating BETWEEN 1 AND 5 THEN rating END', 2)} AS avg_rating
FROM r GROUP BY company, oy, om
"""

RATING_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT company, rating, count(*) AS complaints FROM complaint_rows GROUP BY company, rating)
SELECT company, rating, complaints, {pct('complaints', 'sum(complaints) OVER (PARTITION BY company)')} AS share_pct FROM c
"""

RESOLUTION_RATE_SQL = f"""
WITH r AS (SELECT company, lower(trim(evaluation)) AS e FROM complaint_rows)
SELECT company, count(*) AS complaints, count(*) FILTER (WHERE e IN ('resolved', 'not resolved')) AS evaluated,
       count(*) FILTER (WHERE e = 'resolved') AS resolved,
       {pct("count(*) FILTER (WHERE e = 'resolved')", "count(*) FILTER (WHERE e IN ('resolved', 'not resolved'))")}
         AS resolution_pct
FROM r GROUP BY company
"""

MANAGER_WORKLOAD_SQL = f"""
WITH r AS ({opened()})
SELECT manager, oy AS opened_year, om AS opened_month, count(*) AS complaints, count(DISTINCT company) AS companies
FROM r GROUP BY manager, oy, om
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT company, datediff('day', od, CAST(loaded_at AS DATE)) AS lag FROM ({opened()}))
SELECT company, count(*) AS dated, count(*) FILTER (WHERE lag > 90) AS late,
       {pct('count(*) FILTER (WHERE lag > 90)', 'count(*)')} AS late_pct, CAST(max(lag) AS BIGINT) AS max_lag_days
FROM r GROUP BY company
"""

OPEN_BACKLOG_BY_MONTH_SQL = f"""
WITH r AS (SELECT od, {day('closed_at')} AS cd FROM ({opened()})),
b AS (SELECT date_trunc('month', min(od)) AS lo, date_trunc('month', max(od)) AS hi FROM r),
months AS (SELECT CAST(m AS DATE) AS ms, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
           FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m))
SELECT CAST(year(ms) AS BIGINT) AS year, CAST(month(ms) AS BIGINT) AS month,
       (SELECT count(*) FROM r WHERE od BETWEEN ms AND me) AS opened,
       (SELECT count(*) FROM r WHERE cd BETWEEN ms AND me) AS closed,
       (SELECT count(*) FROM r WHERE od <= me AND (cd IS NULL OR cd > me)) AS open_at_month_end
FROM months
"""

COMPLETE_CALENDAR_SQL = f"""
WITH d AS (SELECT {day('opened_at')} AS dt FROM complaint_rows UNION SELECT {day('closed_at')} FROM complaint_rows),
o AS (SELECT dt FROM d WHERE dt IS NOT NULL),
s AS (SELECT CAST(g AS DATE) AS dt FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM o), generate_series(lo, hi, INTERVAL 1 DAY) AS t(g))
SELECT {key('s.dt')} AS date_key, strftime(s.dt, '%Y-%m-%d') AS full_date, CAST(day(s.dt) AS BIGINT) AS day,
       CAST(month(s.dt) AS BIGINT) AS month, CAST(year(s.dt) AS BIGINT) AS year, o.dt IS NOT NULL AS observed
FROM s LEFT JOIN o ON s.dt = o.dt
"""

COMPANY_MANAGER_BRIDGE_SQL = """
WITH p AS (SELECT company, manager, count(*) AS complaints, min(src_order) AS first_src_order, max(src_order) AS last_src_order
           FROM complaint_rows GROUP BY company, manager)
SELECT *, first_src_order = min(first_src_order) OVER (PARTITION BY company) AS is_first FROM p
"""

STATUS_MIX_SQL = f"""
WITH r AS ({opened()}), c AS (SELECT company, oy, status, count(*) AS complaints FROM r GROUP BY company, oy, status)
SELECT company, oy AS opened_year, status, complaints,
       {pct('complaints', 'sum(complaints) OVER (PARTITION BY company, oy)')} AS share_pct
FROM c
"""

RESPONSE_DAYS_BY_CHANNEL_SQL = f"""
SELECT channel, oy AS opened_year, om AS opened_month, count(*) AS complaints, count({number('response_days')}) AS measured,
       {mean(number('response_days'))} AS avg_response_days
FROM ({opened()}) GROUP BY channel, oy, om
"""

# Every month with the number of its cases known at every age, in full.
EXPECTED_FINAL_VOLUME_SQL = f"""
WITH f AS (SELECT * FROM complaint_rows QUALIFY row_number() OVER (PARTITION BY protocol ORDER BY src_order) = 1),
c AS (SELECT oy * 12 + om AS m, year(loaded_at) * 12 + month(loaded_at) AS a FROM ({opened('f')})),
l AS (SELECT m, greatest(a - m, 0) AS lag, greatest((SELECT max(a) FROM c) - m, 0) AS age FROM c),
k AS (SELECT unnest(range((SELECT max(lag) FROM l))) AS k),
g AS (SELECT k, count(*) FILTER (WHERE lag <= k + 1) AS above, count(*) FILTER (WHERE lag <= k) AS below FROM k LEFT JOIN l ON age >= k + 1 GROUP BY k),
t AS (SELECT m, age, count(*) AS cases FROM l GROUP BY m, age)
SELECT (m - 1) // 12 AS opened_year, (m - 1) % 12 + 1 AS opened_month, cases,
       cases * coalesce((SELECT product(CASE WHEN below = 0 THEN 1.0 ELSE above / below END) FROM g WHERE k >= age), 1.0) AS expected_cases FROM t
"""
