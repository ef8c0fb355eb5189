"""Reference SQL definitions of the queries, in DuckDB's dialect, over views named after the tables.

They are deliberately naive, using per-base rows and inequality joins, and share no logic with the
Spark jobs. The tests compare each job with its reference query.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_SHARED_VIEWS_FILE = "terms.sql"


def sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement for each query file in ``sql/``, keyed by query name."""
    names = sorted(
        file.name for file in _SQL_DIR.iterdir() if file.name != _SHARED_VIEWS_FILE
    )
    return {
        name.removesuffix(".sql"): with_shared_views(
            (_SQL_DIR / name).read_text("utf-8")
        )
        for name in names
    }


def with_shared_views(query: str) -> str:
    """Prepend, as CTEs, the views in ``sql/terms.sql`` that a query references directly or transitively."""
    views = re.findall(
        r"(?ms)^CREATE VIEW (\w+) AS\n(.*?);$",
        (_SQL_DIR / _SHARED_VIEWS_FILE).read_text("utf-8"),
    )
    ctes = [f"result AS (\n{query})"]
    for name, definition in reversed(views):
        if any(re.search(rf"\b{name}\b", cte) for cte in ctes):
            ctes.insert(0, f"{name} AS (\n{definition}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
