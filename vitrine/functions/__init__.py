"""Column expressions shared by the marts: ratios, dates, bags and rules."""

from vitrine.functions.bags import param_int, param_str, user_prop
from vitrine.functions.exprs import (
    chg_pct,
    div0,
    local_date_of_micros,
    local_hour_of_micros,
    pct,
    pct0,
    safe_div,
    yyyymmdd_to_date,
)
from vitrine.functions.rules import first_match, lexicon_rules, tag_array

__all__ = [
    "chg_pct", "div0", "first_match", "lexicon_rules", "local_date_of_micros",
    "local_hour_of_micros", "param_int", "param_str", "pct", "pct0", "safe_div",
    "tag_array", "user_prop", "yyyymmdd_to_date",
]
