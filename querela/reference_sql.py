"""All reference SQL statements (DuckDB), keyed by query name.

Each statement reads the delivered tables as views named after them
(``complaint_rows``, ``complaint_updates``, ``company_registry``,
``municipalities``, ``update_deliveries``) and states what the query of that name returns.
"""

from __future__ import annotations

from querela.jobs import steps_reference
from querela.operators import case_timeline_reference, changes_reference, cleaning_reference, conform_reference
from querela.plans import reports_reference, star_reference

_MODULES = (star_reference, reports_reference, cleaning_reference, conform_reference, changes_reference,
            steps_reference, case_timeline_reference)


def all_reference_sql() -> dict[str, str]:
    out = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name.isupper() and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
