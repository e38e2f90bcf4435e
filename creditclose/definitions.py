"""Reference SQL definitions of the job outputs, used for documentation and tests.

Each definition is a DuckDB SQL file in the ``sql`` directory next to its job. It queries tables
named after the inputs and assumes the default settings. Definitions specify the expected result,
not how to compute it at scale. A file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Jobs that produce the same result as another job with a different implementation.
DEFINITION_ALIASES = {
    "backfill_from_reviews": "backfill_stored_snapshot",
    "build_snapshot": "build_credit_snapshot",
    "order_snapshot": "month_end_reconciliation",
    "reconcile": "month_end_reconciliation",
    "replace_result": "stage_result",
    "store_period": "month_end_reconciliation",
    "stream_reconcile_loans": "reconcile_all_periods",
}


def list_definition_names() -> set[str]:
    return {*_load_sql_files(), *DEFINITION_ALIASES}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    name = DEFINITION_ALIASES.get(name, name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, None]:
    """Return the unique transitive dependencies in topological order, followed by ``name``."""
    resolved: dict[str, None] = {}
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {name: None}


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
