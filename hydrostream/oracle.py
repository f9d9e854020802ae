"""Reference SQL for DuckDB over the landed tables, used to test the queries.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the
shared ``decoded_*.sql`` files hold the decoding steps as common table
expressions.  ``sql_for(name)`` joins them into one statement over views
named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDES = ["decoded_readings", "decoded_registry"]


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def query_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PRELUDES)


def sql_for(name: str) -> str:
    ctes = ",\n".join(_read(p) for p in PRELUDES)
    return f"with {ctes}\n{_read(name)}"


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in query_names()}
