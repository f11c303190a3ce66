"""Reference SQL (DuckDB dialect) restating what each query returns.

Each ``sql/<query>.sql`` file holds one query's final SELECT over the star
tables defined in ``sql/star_tables.sql`` (a body starting with a comma adds
further named subqueries first); :func:`reference_sql` joins the two. A body
starting with WITH stands alone.
The statements are deliberately naive (sequential window, real self-joins) and
serve only as an independent statement of the rules to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star_tables")


def reference_sql(name: str) -> str:
    """Full DuckDB statement for query ``name`` over the landing tables."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH"):
        return body
    prefix = (SQL_DIR / "star_tables.sql").read_text().rstrip()
    return prefix + "\n" + body
