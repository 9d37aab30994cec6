"""Reference SQL (DuckDB) for change messages: orphans, state, history, reopenings."""

from __future__ import annotations

ORPHAN_UPDATES_SQL = """
SELECT DISTINCT update_id, protocol, changed_at FROM complaint_updates u
WHERE NOT EXISTS (SELECT 1 FROM complaint_rows r WHERE r.protocol = u.protocol)
"""

_EVENTS = """
base AS (SELECT protocol, loaded_at AS ts, 0 AS kind, CAST(NULL AS BIGINT) AS update_id, status
         FROM (SELECT *, row_number() OVER (PARTITION BY protocol ORDER BY src_order) AS k FROM complaint_rows) WHERE k = 1),
msg AS (SELECT DISTINCT protocol, changed_at AS ts, 1 AS kind, update_id, status FROM complaint_updates
        WHERE status IS NOT NULL AND protocol IN (SELECT protocol FROM complaint_rows)),
ev AS (SELECT * FROM base UNION ALL SELECT * FROM msg)
"""

COMPLAINT_STATUS_HISTORY_SQL = f"""
WITH {_EVENTS},
o AS (SELECT *, row_number() OVER w AS pos, lag(status) OVER w AS prev FROM ev
      WINDOW w AS (PARTITION BY protocol ORDER BY ts, kind, update_id)),
kept AS (SELECT * FROM o WHERE pos = 1 OR status IS DISTINCT FROM prev)
SELECT protocol, CAST(row_number() OVER w AS BIGINT) AS version, status, ts AS valid_from,
       lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY protocol ORDER BY ts, kind, update_id)
"""

REOPENED_CASES_SQL = f"""
WITH {_EVENTS},
o AS (SELECT *, coalesce(upper(trim(status)) LIKE 'CLOSED%', false) AS closed,
             row_number() OVER (PARTITION BY protocol ORDER BY ts DESC, kind DESC, update_id DESC NULLS LAST) AS back
      FROM ev),
s AS (SELECT *, lag(closed) OVER (PARTITION BY protocol ORDER BY ts, kind, update_id) AS prev_closed FROM o)
SELECT protocol, count(*) FILTER (WHERE prev_closed AND NOT closed) AS reopenings,
       max(status) FILTER (WHERE back = 1) AS last_status
FROM s GROUP BY protocol HAVING count(*) FILTER (WHERE prev_closed AND NOT closed) > 0
"""

_FIELDS = ["status", "evaluation", "answered", "closed_at", "rating", "response_days"]

UPSERT_COMPLAINT_STATE_SQL = """
WITH base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY protocol ORDER BY src_order DESC) AS k
                             FROM complaint_rows) WHERE k = 1),
msg AS (SELECT DISTINCT * FROM complaint_updates WHERE protocol IN (SELECT protocol FROM base)),
agg AS (SELECT protocol, count(*) AS n, max(changed_at) AS last_at, """ + ", ".join(
    f"arg_max({f}, (changed_at, update_id)) FILTER (WHERE {f} IS NOT NULL) AS m_{f}" for f in _FIELDS) + """
        FROM msg GROUP BY protocol)
SELECT b.protocol, b.company, """ + ", ".join(f"coalesce(a.m_{f}, b.{f}) AS {f}" for f in _FIELDS) + """,
       a.last_at AS last_changed_at, CAST(coalesce(a.n, 0) AS BIGINT) AS updates_applied
FROM base b LEFT JOIN agg a USING (protocol)
"""
