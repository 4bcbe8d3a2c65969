"""Reference implementations of each job in plain SQL over the source tables.

A job's query is in the `.sql` file of the same name next to its module. The queries use the
DuckDB dialect and share no logic with the Spark code, so the two can be cross-checked.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    """Wrap `statement` in a query that includes the CTEs defined in `shared_tables.sql`."""
    shared_ctes = (_PLANS_DIR / "shared_tables.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"


def load_sql_queries() -> dict[str, str]:
    """Return the complete SQL query for every job that has one, keyed by job name."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
    }
