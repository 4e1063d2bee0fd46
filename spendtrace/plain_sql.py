"""Reference implementations of each job in plain DuckDB SQL, over views named after the raw tables.

The statements live in the `sql` folders next to the jobs. They are deliberately naive, using nested loops and
all-pairs joins, which makes them easy to read and an independent check on the Spark jobs. In a statement,

- `{{name}}` references the result of another statement as a CTE,
- `{{inline name}}` inlines that statement as a subquery, which sees any tables redefined in the enclosing scope, and
- `{{name}}` renders as true or false when the name is one of the `Corrections`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from spendtrace.settings import Corrections

_PLACEHOLDER = re.compile(r"\{\{(inline )?(\w+)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_sql(name: str, corrections: Corrections = Corrections()) -> str:
    """Render a statement and all its dependencies as a self-contained query."""
    ctes: dict[str, str] = {}

    def resolve_placeholder(placeholder: re.Match) -> str:
        inline, ref_name = placeholder.groups()
        if ref_name in Corrections.names():
            return str(getattr(corrections, ref_name)).lower()
        return (
            f"(\n{render_sql(ref_name, corrections)}\n)"
            if inline
            else register_cte(ref_name)
        )

    def register_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = _PLACEHOLDER.sub(
                resolve_placeholder, statement_files()[cte_name].read_text()
            )
        return cte_name

    register_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
