"""Reference SQL (DuckDB) for the current case table, the change feed and case timelines."""

from __future__ import annotations

from querela.operators.changes_reference import _EVENTS
from querela.operators.conform_reference import _REG, _norm
from querela.sql_rules import answered, day, mean, number, opened, pct

_NEWEST = "SELECT protocol, " + ", ".join(
    f"arg_max({f}, (changed_at, update_id)) FILTER (WHERE {f} IS NOT NULL) AS {f}"
    for f in ("status", "evaluation", "answered", "rating", "closed_at")) + " FROM complaint_updates GROUP BY protocol"

CURRENT_CASE_TABLE_SQL = f"""
WITH b AS (SELECT *, min(loaded_at) OVER (PARTITION BY protocol) AS first_loaded_at,
                  row_number() OVER (PARTITION BY protocol ORDER BY src_order DESC) AS k FROM complaint_rows),
n AS ({_NEWEST}), reg AS ({_REG}),
m AS (SELECT {_norm('state')} AS s, {_norm('city')} AS c, min(municipality_id) AS municipality_id FROM municipalities GROUP BY 1, 2)
SELECT b.protocol, reg.registry_id, m.municipality_id, b.problem, coalesce(n.status, b.status) AS status,
       coalesce(n.evaluation, b.evaluation) AS evaluation, coalesce(n.answered, b.answered) AS answered,
       coalesce(n.rating, b.rating) AS rating, {day('b.opened_at')} AS opened_date,
       {day('coalesce(n.closed_at, b.closed_at)')} AS closed_date, b.first_loaded_at
FROM b LEFT JOIN n USING (protocol) LEFT JOIN reg ON {_norm('b.company')} = reg.k
LEFT JOIN m ON {_norm('b.state')} = m.s AND {_norm('b.city')} = m.c WHERE b.k = 1
"""

_FIELDS = ["status", "evaluation", "answered", "closed_at", "rating", "response_days"]

# Every case, field and delivery in full: the value after each delivery, compared with that before it.
CASE_CHANGES_BY_DELIVERY_SQL = """
WITH base AS (SELECT * FROM complaint_rows QUALIFY row_number() OVER (PARTITION BY protocol ORDER BY src_order DESC) = 1),
d AS (SELECT delivery_name, row_number() OVER (ORDER BY min(delivered_at), delivery_name) AS n FROM update_deliveries GROUP BY 1),
v AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT protocol, update_id, changed_at, '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM complaint_updates WHERE {f} IS NOT NULL"
    for f in _FIELDS) + """),
b AS (""" + " UNION ALL ".join(f"SELECT protocol, '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM base" for f in _FIELDS) + """),
m AS (SELECT v.*, d.n FROM v JOIN update_deliveries USING (update_id) JOIN d USING (delivery_name)),
touched AS (SELECT DISTINCT protocol, field, n FROM m JOIN b USING (protocol, field)),
s AS (SELECT t.protocol, t.field, t.n,
             coalesce((SELECT arg_max(value, (changed_at, update_id)) FROM m WHERE m.protocol = t.protocol AND m.field = t.field AND m.n < t.n), b.value) AS old_value,
             (SELECT arg_max(value, (changed_at, update_id)) FROM m WHERE m.protocol = t.protocol AND m.field = t.field AND m.n <= t.n) AS new_value
      FROM touched t JOIN b USING (protocol, field))
SELECT d.delivery_name, s.protocol, s.field, s.old_value, s.new_value FROM s JOIN d USING (n) WHERE old_value IS DISTINCT FROM new_value
"""

MONTHLY_STATUS_SNAPSHOT_SQL = f"""
WITH {_EVENTS},
months AS (SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS m FROM ev),
company AS (SELECT protocol, company FROM complaint_rows QUALIFY row_number() OVER (PARTITION BY protocol ORDER BY src_order) = 1),
at_end AS (SELECT m, protocol, status FROM months JOIN ev ON ev.ts < m + INTERVAL 1 MONTH
           QUALIFY row_number() OVER (PARTITION BY m, protocol ORDER BY ts DESC, kind DESC, update_id DESC NULLS LAST) = 1)
SELECT year(m) AS year, month(m) AS month, company, status, count(*) AS cases
FROM at_end JOIN company USING (protocol) GROUP BY ALL
"""

STATUS_AT_DELIVERY_SQL = f"""
WITH {_EVENTS},
hit AS (SELECT r.src_order, ev.ts, ev.status FROM complaint_rows r JOIN ev ON ev.protocol = r.protocol AND ev.ts <= r.loaded_at
        QUALIFY row_number() OVER (PARTITION BY r.src_order ORDER BY ts DESC, kind DESC, update_id DESC NULLS LAST) = 1)
SELECT r.src_order, r.protocol, r.status AS delivered_status, hit.status AS case_status, hit.ts AS status_since
FROM complaint_rows r LEFT JOIN hit USING (src_order)
"""

CASE_WAREHOUSE_REFRESH_SQL = f"""
WITH b AS (SELECT protocol, company, opened_at, answered, response_days FROM complaint_rows
           QUALIFY row_number() OVER (PARTITION BY protocol ORDER BY src_order DESC) = 1),
n AS (SELECT protocol, arg_max(answered, (changed_at, update_id)) FILTER (WHERE answered IS NOT NULL) AS answered,
             arg_max(response_days, (changed_at, update_id)) FILTER (WHERE response_days IS NOT NULL) AS response_days FROM complaint_updates GROUP BY protocol),
c AS (SELECT b.company, b.opened_at, coalesce(n.answered, b.answered) AS answered, coalesce(n.response_days, b.response_days) AS response_days
      FROM b LEFT JOIN n USING (protocol)), reg AS ({_REG}), r AS ({opened('c')})
SELECT reg.registry_id, (SELECT trade_name FROM company_registry g WHERE g.registry_id = reg.registry_id) AS trade_name, oy AS opened_year,
       om AS opened_month, count(*) AS cases, {mean(number('response_days'))} AS avg_response_days,
       {pct(f"count(*) FILTER (WHERE {answered()})", 'count(*)')} AS response_rate_pct
FROM r LEFT JOIN reg ON {_norm('r.company')} = reg.k GROUP BY reg.registry_id, oy, om
"""
