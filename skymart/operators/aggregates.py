"""Aggregations over additive measures and report counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.schemas import MART_MONEY, TOTAL_MONEY


def additive_sums(prefix: str = "") -> list[Column]:
    """Sums of the four mart measures, typed as the mart stores them."""
    return [
        F.sum("ask").cast("double").alias(f"{prefix}ask"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MART_MONEY).alias(f"{prefix}revenue"),
        F.coalesce(F.sum("boarded_count"), F.lit(0)).cast("bigint").alias(f"{prefix}boarded_count"),
        F.sum("rpk").cast("double").alias(f"{prefix}rpk"),
    ]


def nonzero_measures() -> Column:
    """True unless all four measures are zero."""
    return ~(
        (F.col("ask") == 0) & (F.col("revenue") == 0) & (F.col("boarded_count") == 0) & (F.col("rpk") == 0)
    )


def merge_partials(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum additive deltas to one row per key and drop keys whose measures are all zero."""
    return deltas.groupBy(*keys).agg(*additive_sums()).where(nonzero_measures())


def report_totals() -> list[Column]:
    """Route-level totals of the mart measures, with money widened for large sums."""
    return [
        F.sum("ask").cast("double").alias("total_ask"),
        F.coalesce(F.sum("boarded_count"), F.lit(0)).cast("bigint").alias("total_passengers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_MONEY).alias("total_revenue"),
        F.sum("rpk").cast("double").alias("total_rpk"),
    ]


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; a null condition does not count."""
    return F.count(F.when(cond, F.lit(1)))


def mean_where(value: Column, cond: Column) -> Column:
    """Mean of ``value`` over rows where ``cond`` is true; null if none."""
    return F.avg(F.when(cond, value))
