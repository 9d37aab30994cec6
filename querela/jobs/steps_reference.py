"""Reference SQL (DuckDB) for the individual step jobs."""

from __future__ import annotations

from querela.plans.star_reference import COMPANY_SCORECARD_SQL, DIM_COMPANY_CTE, FACT_CTE
from querela.schema import COMPLAINT_COLUMNS
from querela.sql_rules import answered, day, key

SOURCE_VIEW_SQL = "SELECT " + ", ".join(COMPLAINT_COLUMNS) + " FROM complaint_rows"
PARQUET_SINK_SQL = SOURCE_VIEW_SQL
PARQUET_SCAN_SQL = SOURCE_VIEW_SQL
CATALOG_SCAN_SQL = COMPANY_SCORECARD_SQL
CASE_PREDICATE_SQL = f"SELECT src_order, answered, CASE WHEN {answered()} THEN 1 END AS answered_one FROM complaint_rows"
DENSE_ROW_ID_SQL = "SELECT src_order, CAST(row_number() OVER (ORDER BY src_order) AS BIGINT) AS complaint_id FROM complaint_rows"
LOOKUP_SINGLE_KEY_SQL = (f"SELECT r.src_order, r.company, c.company_id FROM complaint_rows r "
                         f"LEFT JOIN ({DIM_COMPANY_CTE}) c ON r.company IS NOT DISTINCT FROM c.company")
LOOKUP_COMPOSITE_KEY_SQL = (f"SELECT r.src_order, f.status_id, f.location_id, f.problem_id FROM ({FACT_CTE}) f "
                            f"JOIN (SELECT src_order, row_number() OVER (ORDER BY src_order) AS complaint_id "
                            f"FROM complaint_rows) r USING (complaint_id)")
UNION_DATES_SQL = (f"SELECT day FROM (SELECT {day('opened_at')} AS day FROM complaint_rows UNION "
                   f"SELECT {day('closed_at')} FROM complaint_rows) WHERE day IS NOT NULL")
DATE_KEYS_SQL = (f"SELECT src_order, coalesce({key(day('opened_at'))}, -1) AS opened_key, "
                 f"coalesce({key(day('closed_at'))}, -1) AS closed_key FROM complaint_rows")
