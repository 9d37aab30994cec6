"""Reference SQL (DuckDB) for name conforming and registry attribution."""

from __future__ import annotations

from querela.sql_rules import answered, mean, number, opened, pct, ratio


def _norm(c: str) -> str:
    return f"nullif(lower(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g'))), '')"


_REG = f"SELECT {_norm('trade_name')} AS k, min(registry_id) AS registry_id FROM company_registry GROUP BY 1"

CONFORM_COMPANIES_SQL = f"""
WITH c AS (SELECT company, count(*) AS complaints FROM complaint_rows GROUP BY company), reg AS ({_REG})
SELECT c.company, c.complaints, reg.registry_id FROM c LEFT JOIN reg ON {_norm('c.company')} = reg.k
"""

CONFORM_LOCATIONS_SQL = f"""
WITH c AS (SELECT state, city, count(*) AS complaints FROM complaint_rows GROUP BY state, city),
m AS (SELECT {_norm('state')} AS s, {_norm('city')} AS ci, min(municipality_id) AS municipality_id FROM municipalities GROUP BY 1, 2)
SELECT c.state, c.city, c.complaints, m.municipality_id FROM c LEFT JOIN m ON {_norm('c.state')} = m.s AND {_norm('c.city')} = m.ci
"""

CONFORMED_COMPANY_SCORECARD_SQL = f"""
WITH reg AS ({_REG}), r AS ({opened()}),
x AS (SELECT r.*, reg.registry_id FROM r LEFT JOIN reg ON {_norm('r.company')} = reg.k)
SELECT x.registry_id, (SELECT trade_name FROM company_registry g WHERE g.registry_id = x.registry_id) AS trade_name,
       oy AS opened_year, om AS opened_month, count(*) AS complaints, {mean(number('response_days'))} AS avg_response_days,
       {pct(f"count(*) FILTER (WHERE {answered()})", 'count(*)')} AS response_rate_pct
FROM x GROUP BY x.registry_id, oy, om
"""

COMPANY_SEGMENT_VOLUME_SQL = f"""
WITH reg AS ({_REG}), r AS ({opened()})
SELECT g.segment, r.oy AS opened_year, count(*) AS complaints
FROM r LEFT JOIN reg ON {_norm('r.company')} = reg.k LEFT JOIN company_registry g ON g.registry_id = reg.registry_id
GROUP BY g.segment, r.oy
"""

COMPLAINTS_PER_CAPITA_SQL = f"""
WITH c AS (SELECT state, city, count(*) AS complaints FROM complaint_rows GROUP BY state, city),
m AS (SELECT {_norm('state')} AS s, {_norm('city')} AS ci, min(municipality_id) AS municipality_id FROM municipalities GROUP BY 1, 2),
x AS (SELECT m.municipality_id, sum(c.complaints) AS complaints FROM c JOIN m ON {_norm('c.state')} = m.s AND {_norm('c.city')} = m.ci
      GROUP BY m.municipality_id)
SELECT x.municipality_id, g.state, g.city, g.population, CAST(x.complaints AS BIGINT) AS complaints,
       {ratio('x.complaints', 'g.population', 100000, 2)} AS per_100k
FROM x JOIN municipalities g USING (municipality_id) WHERE g.population > 0
"""
