"""Text labels of the reports: route names and the route health class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health classes of a route, from its yield and load factor.
HEALTHY = "Healthy"
DEMAND_ISSUE = "Demand Issue"
PRICING_ISSUE = "Pricing Issue"
POOR = "Poor"

# Thresholds of the health classes: yield in roubles per passenger-km and
# load factor as a fraction, and the target revenue per seat-km used to rank
# routes by how far they lag.
MIN_YIELD = 11.0
MIN_LOAD_FACTOR = 0.7
TARGET_RASK = 7.7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_label(dep: Column | str, arr: Column | str) -> Column:
    """Directed route name such as ``'SVO - LED'``."""
    return F.concat(_col(dep), F.lit(" - "), _col(arr))


def classify_performance(
    yield_: Column | str,
    load_factor: Column | str,
    min_yield: float = MIN_YIELD,
    min_load: float = MIN_LOAD_FACTOR,
    eps: float = 0.0,
) -> Column:
    """Health class from unrounded ratios; the first matching branch wins.

    Both thresholds met: Healthy.  Only the yield: Demand Issue.  Only the
    load factor (less ``eps``): Pricing Issue.  Otherwise Poor.  A null ratio
    fails every comparison.
    """
    y, lf = _col(yield_), _col(load_factor)
    return (
        F.when((y >= min_yield) & (lf >= min_load), F.lit(HEALTHY))
        .when(y >= min_yield, F.lit(DEMAND_ISSUE))
        .when(lf >= F.lit(min_load) - F.lit(eps), F.lit(PRICING_ISSUE))
        .otherwise(F.lit(POOR))
    )
