"""Reference SQL implementations that the tests use to verify query results.

They run on DuckDB, over views named after the tables in a data directory, and favour obvious
correctness over performance. Shared CTEs are in ``views/``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for a query."""
    return prepend_ctes((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend the shared views that ``sql`` references, directly or transitively, as CTEs."""
    view_paths = {path.stem: path for path in (SQL_DIR / "views").glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(statement: str) -> None:
        for token in re.findall(r"\w+", statement):
            if token in view_paths and token not in ctes:
                view_sql = view_paths[token].read_text(encoding="utf-8")
                collect_ctes(view_sql)
                ctes[token] = view_sql

    collect_ctes(sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{view_sql})" for name, view_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})" if ctes else sql
