"""DuckDB SQL that states the exact result of the deterministic jobs.

Each ``memberflow/plans/sql/<job>.sql`` file is one SELECT over the export tables
(as views named ``deals``, ``opportunities``, ``attorney_activity``,
``column_contract`` and ``activity_files``). A file may include another as a
subquery with ``{{name}}``; files whose name starts with ``_`` are shared
building blocks, not jobs. The tests run every job against its SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def load_sql(name: str) -> str:
    """The SQL of one file with its includes expanded as parenthesised subqueries."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines)
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)) + ")", body)


def job_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def load_all() -> dict[str, str]:
    return {name: load_sql(name) for name in job_names()}
