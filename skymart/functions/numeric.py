"""Arithmetic helpers with the project's numeric conventions.

* Ratios of sums never raise: ``x / 0`` is +infinity (or -infinity for a
  negative numerator) and ``0 / 0`` is null, so a route with revenue but no
  passengers still gets a label, and an empty route gets none.
* Report rounding is half to even on the decimal value of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; ``x/0`` is signed infinity, ``0/0`` and nulls are null."""
    n, d = as_double(num), as_double(den)
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(POS_INF))
        .when(n < 0, F.lit(NEG_INF))
        .otherwise(F.lit(None).cast("double"))
    )


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even.

    The value is first scaled and rounded to six decimals, which absorbs the
    summation noise of the last binary digits, and then rounded to an integer
    with ``rint`` (ties to even).  Infinities and nulls pass through.
    """
    x = as_double(c)
    scale = float(10**places)
    scaled = F.round(x * scale, 6)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(POS_INF)), x).otherwise(F.rint(scaled) / scale)
