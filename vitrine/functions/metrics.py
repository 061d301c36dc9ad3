"""How report metrics follow from summed parts.

A ratio is never summed or averaged: reports add up its parts and divide last.  Each metric
is defined here once, with its scale and which direction is an improvement.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.exprs import div0
from vitrine.functions.rules import first_match


@dataclass(frozen=True)
class Metric:
    """A sum, or ``scale`` times (``part`` - ``less``) over ``per``."""

    part: str
    per: str | None = None
    scale: float = 1.0
    less: str | None = None
    lower_is_better: bool = False

    @property
    def parts(self) -> set[str]:
        return {name for name in (self.part, self.per, self.less) if name}

    def value(self, sums: Callable[[str], Column] = F.col) -> Column:
        """The metric from sums without NULLs; 0 on a zero denominator."""
        top = sums(self.part) - sums(self.less) if self.less else sums(self.part)
        return (div0(top, sums(self.per)) if self.per else top.cast("double")) * F.lit(self.scale)


METRICS = {
    "spend_krw": Metric("spend_krw"),
    "ga_revenue": Metric("ga_revenue"),
    "cpc": Metric("spend_krw", "clicks", lower_is_better=True),
    "cpm": Metric("spend_krw", "impressions", 1000.0, lower_is_better=True),
    "cac_krw": Metric("spend_krw", "acquired_users", lower_is_better=True),
    "cpa_krw": Metric("spend_krw", "purchases", lower_is_better=True),
    "roas": Metric("ga_revenue", "spend_krw"),
    "platform_roas": Metric("platform_revenue", "spend_krw"),
    "aov": Metric("ga_revenue", "purchases"),
    "ctr_pct": Metric("clicks", "impressions", 100.0),
    "click_to_purchase_pct": Metric("purchases", "clicks", 100.0),
    "session_cvr_pct": Metric("purchases", "sessions", 100.0),
    "user_cvr_pct": Metric("purchases", "users", 100.0),
    "atc_rate_pct": Metric("add_to_carts", "sessions", 100.0),
    "cart_abandonment_pct": Metric("add_to_carts", "add_to_carts", 100.0, "purchases", True),
    "meta_roas": Metric("meta_purchase_value", "spend_krw"),
    "ga_cvr_pct": Metric("ga_purchases", "ga_sessions", 100.0),
}


def is_rate(metric: str) -> bool:
    """Percentages change by points, all other metrics by per cent of the earlier value."""
    return metric.endswith("_pct")


def change(current: Column, previous: Column, rate: Column) -> Column:
    """Change in points for a rate, else in per cent of the earlier value (NULL if that is 0)."""
    return (F.when(rate, current - previous)
            .when(previous != 0, (current - previous) / previous * 100))


def direction(current: Column, previous: Column, change: Column, flat: float) -> Column:
    """``new`` where nothing was before, ``flat`` within the band, else ``up`` or ``down``."""
    return first_match([((previous == 0) & (current > 0), "new"),
                        (((previous == 0) & (current == 0)) | (F.abs(change) < flat), "flat"),
                        (change > 0, "up")], "down")
