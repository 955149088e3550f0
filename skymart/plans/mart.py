"""The additive route-economics mart and its daily aircraft rollup.

Three feeds add up in the mart: capacity from enriched flights, revenue from
wide tickets and traffic from wide passes.  Each source row contributes to
the mart key built from its own wide row, so the feeds never need to be
joined with each other: the mart is a union of deltas summed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.operators.aggregates import additive_sums, merge_partials
from skymart.schemas import MART_KEY, MART_MONEY, ROLLUP_KEY


def mart_key(flight_no: str = "flight_no") -> list[Column]:
    """The mart key of a wide row; null texts become ''."""
    return [
        F.col("departure_date"),
        F.coalesce(F.col("departure_airport"), F.lit("")).alias("departure_airport"),
        F.coalesce(F.col("arrival_airport"), F.lit("")).alias("arrival_airport"),
        F.coalesce(F.col("aircraft_code"), F.lit("")).alias("aircraft_code"),
        F.coalesce(F.col(flight_no), F.lit("")).alias("flight_no"),
    ]


def _zero_money() -> Column:
    return F.lit(0).cast(MART_MONEY)


def capacity_deltas(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One unsummed delta per enriched flight carrying only its seat-kilometres; ``keep`` names further columns to pass on."""
    return enriched.select(
        *keep,
        *mart_key(),
        F.col("ask").cast("double").alias("ask"),
        _zero_money().alias("revenue"),
        F.lit(0).cast("bigint").alias("boarded_count"),
        F.lit(0.0).alias("rpk"),
    )


def ticket_deltas(wide_tickets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One unsummed revenue delta per wide ticket row (a null amount adds nothing)."""
    return wide_tickets.select(
        *keep,
        *mart_key(),
        F.lit(0.0).alias("ask"),
        F.col("amount").cast(MART_MONEY).alias("revenue"),
        F.lit(0).cast("bigint").alias("boarded_count"),
        F.lit(0.0).alias("rpk"),
    )


def pass_deltas(wide_passes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One unsummed traffic delta per wide pass: boarded if it has a boarding number."""
    return wide_passes.select(
        *keep,
        *mart_key(),
        F.lit(0.0).alias("ask"),
        _zero_money().alias("revenue"),
        F.when(F.col("boarding_no").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("boarded_count"),
        F.col("distance_km").cast("double").alias("rpk"),
    )


def capacity_feed(enriched: DataFrame) -> DataFrame:
    """The capacity feed: one row per enriched flight, not summed."""
    return capacity_deltas(enriched)


def revenue_feed(wide_tickets: DataFrame) -> DataFrame:
    """The revenue feed: ticket amounts summed per mart key, other measures zero."""
    return ticket_deltas(wide_tickets).groupBy(*MART_KEY).agg(*additive_sums())


def boarding_feed(wide_passes: DataFrame) -> DataFrame:
    """The traffic feed: boarded passengers and passenger-km per mart key."""
    return pass_deltas(wide_passes).groupBy(*MART_KEY).agg(*additive_sums())


def mart_deltas(enriched: DataFrame, wide_tickets: DataFrame, wide_passes: DataFrame) -> DataFrame:
    """All three feeds as one stream of unsummed deltas with the mart schema."""
    return capacity_deltas(enriched).unionByName(ticket_deltas(wide_tickets)).unionByName(pass_deltas(wide_passes))


def flight_metrics(deltas: DataFrame) -> DataFrame:
    """The merged mart: deltas summed to one row per key, all-zero keys dropped.

    One shuffle for the whole mart: partial sums are formed inside each map
    task over the union of the feeds, so only one row per key and task moves.
    """
    return merge_partials(deltas, MART_KEY)


def aircraft_daily_rollup(mart: DataFrame) -> DataFrame:
    """The mart pre-summed by departure date and aircraft type."""
    return mart.groupBy(*ROLLUP_KEY).agg(*additive_sums())
