"""Reference SQL (DuckDB dialect) that states what a query returns.

One ``.sql`` file per query in the ``sql`` folder beside this module,
named after the query.  A report over a mart refers to the mart's SQL as
``{{name}}``; it is inlined as a sub-query, so every statement stands
alone.  The tests run each statement over the same tables, registered as
views under their names, and compare with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for match in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + match + "}}", "(\n" + sql(match) + "\n)")
    return text


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
