"""Rule lists compiled to Spark columns.

A first-match rule list becomes one ``CASE WHEN`` chain; a lexicon of
regular expressions becomes one array of tags per row.  Lexicons are small
configuration tables, so they are collected once on the driver and folded
into the projection instead of being joined on a regex predicate (which
would force a nested-loop join).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lexicons and alias maps are configuration; refuse anything that is not.
MAX_LEXICON_ROWS = 10_000


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """CASE WHEN c1 THEN v1 WHEN c2 THEN v2 … ELSE default END.

    A NULL condition falls through to the next rule.
    """
    expr = None
    for cond, value in rules:
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(dflt) if expr is not None else dflt


def lexicon_rules(lexicon: DataFrame, scope: str) -> list[tuple[str, str]]:
    """(tag, pattern) pairs of one lexicon scope, in tag then pattern order."""
    rows = (lexicon.filter(F.col("scope") == scope)
            .select("tag", "pattern").distinct()
            .orderBy("tag", "pattern")
            .limit(MAX_LEXICON_ROWS + 1).collect())
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError(f"lexicon scope {scope!r} exceeds {MAX_LEXICON_ROWS} rows")
    return [(r["tag"], r["pattern"]) for r in rows]


def tag_array(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Sorted distinct tags whose pattern is found in ``text``."""
    rules = list(rules)
    if not rules:
        return F.array().cast("array<string>")
    hits = [F.when(text.rlike(pattern), F.lit(tag)) for tag, pattern in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))
