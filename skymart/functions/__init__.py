"""Scalar column functions: distances, time arithmetic, rounding, labels."""

from skymart.functions.geo import with_geodesic_km
from skymart.functions.labels import classify_performance, route_label
from skymart.functions.numeric import round_half_even, safe_ratio
from skymart.functions.time import departure_date, minutes_between, year_month

__all__ = [
    "classify_performance",
    "departure_date",
    "minutes_between",
    "round_half_even",
    "route_label",
    "safe_ratio",
    "with_geodesic_km",
    "year_month",
]
