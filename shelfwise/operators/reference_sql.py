"""DuckDB statements that state what the business questions return.

Each ``sql/<name>.sql`` file computes one question over a relation ``e``, the enriched
table, itself defined in ``sql/enriched.sql`` over the raw tables registered under their
own names (stores, weekly_context, dept_sales). The test suite runs them with DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("shelfwise.operators") / "sql"


def sql_text(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full statement for one question, over the raw tables."""
    return (
        "WITH e AS (\n" + sql_text("enriched") + "\n)\n"
        "SELECT * FROM (\n" + sql_text(name) + "\n) AS answer"
    )


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "enriched.sql")
