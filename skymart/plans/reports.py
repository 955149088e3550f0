"""Route economics and punctuality reports.

Economic reports read the mart and never average per-row ratios: yield, load
factor and revenue per seat-km are ratios of sums.  Punctuality reports read
the operations table (one row per flight with its newest status).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.labels import TARGET_RASK, classify_performance, route_label
from skymart.functions.numeric import round_half_even, safe_ratio
from skymart.functions.time import EPOCH_DATE, year_month
from skymart.operators.aggregates import count_where, mean_where, report_totals
from skymart.plans.statuses import CANCELLED, ON_TIME_GRACE_MINUTES
from skymart.schemas import MART_KEY, MART_MONEY
from skymart.sources.dimensions import Dimension

# Tolerance of the flagship report on the load-factor threshold of the
# Pricing Issue class.
PRICING_TOLERANCE = 1e-6


def _date(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def in_window(date_col: str, start: dt.date | str, end: dt.date | str) -> Column:
    """Half-open date window ``[start, end)``."""
    return (F.col(date_col) >= _date(start)) & (F.col(date_col) < _date(end))


def within(df: DataFrame, start: dt.date | str, end: dt.date | str, date_col: str = "departure_date") -> DataFrame:
    """Rows with ``date_col`` in ``[start, end)``.

    When the table is stored by ``departure_month`` (as the stored mart and
    wide tables are), the matching month range is added as a partition filter
    so that only those month folders are listed and read.
    """
    out = df.where(in_window(date_col, start, end))
    if "departure_month" in df.columns:
        s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end)) - dt.timedelta(days=1)
        out = out.where(F.col("departure_month").between(s.year * 100 + s.month, e.year * 100 + e.month))
    return out


def unit_ratios(with_rask: bool = True) -> dict[str, Column]:
    """Unrounded yield, load factor and revenue per seat-km from report totals."""
    ratios = {
        "yield": safe_ratio("total_revenue", "total_rpk"),
        "load_factor": safe_ratio("total_rpk", "total_ask"),
    }
    if with_rask:
        ratios["rask"] = safe_ratio("total_revenue", "total_ask")
    return ratios


def economics_by(mart: DataFrame, keys: Sequence[str], with_rask: bool = True) -> DataFrame:
    """Totals and unit ratios of the mart per ``keys``."""
    return mart.groupBy(*keys).agg(*report_totals()).withColumns(unit_ratios(with_rask))


def city_of(airports: Dimension, code_col: str, out: str) -> DataFrame:
    """Lookup side mapping an airport code column to its city."""
    return airports.side(airports.df.select(F.col("airport_code").alias(code_col), F.col("city").alias(out)))


def with_cities(df: DataFrame, airports: Dimension, dep: str = "departure_airport", arr: str = "arrival_airport") -> DataFrame:
    """Add dep_city and arr_city by exact code; unknown codes give ''."""
    out = df.join(city_of(airports, dep, "dep_city"), dep, "left").join(city_of(airports, arr, "arr_city"), arr, "left")
    return out.withColumns({"dep_city": F.coalesce("dep_city", F.lit("")), "arr_city": F.coalesce("arr_city", F.lit(""))})


PERFORMANCE_COLUMNS = [
    "route",
    "dep_city",
    "arr_city",
    "total_ask",
    "total_passengers",
    "total_revenue",
    "yield",
    "load_factor",
    "rask",
    "performance",
]


def route_performance(
    mart: DataFrame,
    airports: Dimension,
    start: dt.date | str = "2016-09-01",
    end: dt.date | str = "2016-10-01",
    min_yield: float = 11.0,
    min_load: float = 0.7,
    target_rask: float = TARGET_RASK,
) -> DataFrame:
    """The flagship route report over ``[start, end)``.

    Earning routes only, rounded ratios (half to even), the health class from
    unrounded ratios, and rows ordered by how far revenue lags the target
    revenue per seat-km (revenue - target x ASK, most negative first).
    """
    econ = economics_by(within(mart, start, end), ["departure_airport", "arrival_airport"])
    econ = econ.where(F.col("total_revenue") > 0)
    econ = with_cities(econ, airports)
    gap = F.col("total_revenue").cast("double") - F.lit(target_rask) * F.col("total_ask")
    out = econ.select(
        route_label("departure_airport", "arrival_airport").alias("route"),
        "dep_city",
        "arr_city",
        round_half_even("total_ask", 0).alias("total_ask"),
        "total_passengers",
        "total_revenue",
        round_half_even("yield", 2).alias("yield"),
        round_half_even("load_factor", 4).alias("load_factor"),
        round_half_even("rask", 2).alias("rask"),
        classify_performance("yield", "load_factor", min_yield, min_load, PRICING_TOLERANCE).alias("performance"),
        gap.alias("__gap"),
    )
    return out.orderBy("__gap", "route").drop("__gap")


PUNCTUALITY_COLUMNS = ["route", "dep_city", "arr_city", "total_flights", "otp", "avg_delay", "cancelled_flights"]


def punctuality_measures(grace: int = ON_TIME_GRACE_MINUTES) -> list[Column]:
    """Flights, on-time share, mean positive delay and cancellations of a group."""
    delay = F.col("delay_minutes")
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_flights"),
        (count_where(delay <= grace) / F.count(F.lit(1))).alias("otp"),
        mean_where(delay.cast("double"), delay > 0).alias("avg_delay"),
        count_where(F.col("status") == CANCELLED).cast("bigint").alias("cancelled_flights"),
    ]


def route_punctuality(
    ops: DataFrame,
    airports: Dimension,
    start: dt.date | str = "2015-11-01",
    end: dt.date | str = "2016-09-01",
    only_status: str | None = None,
) -> DataFrame:
    """Punctuality per directed route over flights departing in ``[start, end)``.

    ``only_status`` keeps only flights whose newest status is exactly that
    value before grouping.  Ordered by on-time share, worst first, then route.
    """
    ops = ops.where(in_window("departure_date", start, end))
    if only_status is not None:
        ops = ops.where(F.col("status") == only_status)
    grouped = ops.groupBy("departure_airport", "arrival_airport").agg(*punctuality_measures())
    grouped = with_cities(grouped, airports)
    out = grouped.select(route_label("departure_airport", "arrival_airport").alias("route"), *PUNCTUALITY_COLUMNS[1:])
    return out.orderBy("otp", "route")


OVERVIEW_COLUMNS = PERFORMANCE_COLUMNS + ["total_flights", "otp", "avg_delay", "cancelled_flights"]
FLIGHT_MATCH_KEY = ["flight_no", "departure_date", "departure_airport", "arrival_airport"]


def route_overview(
    ops: DataFrame,
    mart: DataFrame,
    airports: Dimension,
    start: dt.date | str = "2016-09-01",
    end: dt.date | str = "2016-10-01",
    min_yield: float = 11.0,
    min_load: float = 0.7,
) -> DataFrame:
    """Economics beside punctuality per route for flights departing in ``[start, end)``.

    Both sides are aggregated before they meet: punctuality over the window's
    flights, economics over each mart row matching at least one of those
    flights by number, date and both airports.  Joining first would count a
    flight once per mart row and a mart row once per flight sharing its key.
    Unrounded ratios, no tolerance on the class thresholds, earning routes
    only, worst on-time share first.
    """
    flights = ops.where(in_window("departure_date", start, end))
    punct = flights.groupBy("departure_airport", "arrival_airport").agg(*punctuality_measures())
    keys = flights.select(*FLIGHT_MATCH_KEY).distinct()
    # A matching mart row carries the date of a flight in the window, so the
    # window also bounds the mart side (and prunes its months when stored).
    matched = within(mart, start, end).join(keys, FLIGHT_MATCH_KEY, "left_semi")
    econ = economics_by(matched, ["departure_airport", "arrival_airport"]).where(F.col("total_revenue") > 0)
    both = with_cities(econ.join(punct, ["departure_airport", "arrival_airport"], "inner"), airports)
    out = both.select(
        route_label("departure_airport", "arrival_airport").alias("route"),
        "dep_city",
        "arr_city",
        "total_ask",
        "total_passengers",
        "total_revenue",
        "yield",
        "load_factor",
        "rask",
        classify_performance("yield", "load_factor", min_yield, min_load, 0.0).alias("performance"),
        "total_flights",
        "otp",
        "avg_delay",
        "cancelled_flights",
    )
    return out.orderBy("otp", "route")


KPI_COLUMNS = ["total_ask", "total_passengers", "total_revenue", "total_rpk", "yield", "load_factor", "rask"]


def kpis_by(mart: DataFrame, key: str) -> DataFrame:
    """Whole-history totals and unit ratios per one mart key column."""
    return economics_by(mart, [key]).select(key, *KPI_COLUMNS)


def daily_network_kpis(mart: DataFrame) -> DataFrame:
    """Network totals and load factor per departure date."""
    return economics_by(mart, ["departure_date"], with_rask=False).select(
        "departure_date", "total_ask", "total_passengers", "total_rpk", "total_revenue", "load_factor"
    )


def city_pair_kpis(
    mart: DataFrame, airports: Dimension, start: dt.date | str = "2016-09-01", end: dt.date | str = "2016-10-01"
) -> DataFrame:
    """Economics per directed city pair, airports of one city merged."""
    per_route = within(mart, start, end).groupBy("departure_airport", "arrival_airport").agg(
        *report_totals()
    )
    cities = with_cities(per_route, airports)
    out = cities.groupBy("dep_city", "arr_city").agg(
        F.sum("total_ask").alias("total_ask"),
        F.sum("total_passengers").cast("bigint").alias("total_passengers"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("total_rpk").alias("total_rpk"),
    )
    return out.withColumns(unit_ratios(with_rask=False)).select(
        "dep_city", "arr_city", "total_ask", "total_passengers", "total_revenue", "total_rpk", "yield", "load_factor"
    )


def monthly_economics(mart: DataFrame) -> DataFrame:
    """Totals and unit ratios per earning route and departure month, placeholder date excluded."""
    dated = mart.where(F.col("departure_date") != F.lit(EPOCH_DATE).cast("date")).withColumn(
        "month", year_month("departure_date")
    )
    return economics_by(dated, ["month", "departure_airport", "arrival_airport"]).where(F.col("total_revenue") > 0)


def monthly_route_performance(mart: DataFrame, min_yield: float = 11.0, min_load: float = 0.7) -> DataFrame:
    """Economics and health class per route and departure month, placeholder date excluded."""
    return monthly_economics(mart).select(
        "month",
        route_label("departure_airport", "arrival_airport").alias("route"),
        "total_ask",
        "total_passengers",
        "total_revenue",
        "yield",
        "load_factor",
        "rask",
        classify_performance("yield", "load_factor", min_yield, min_load, PRICING_TOLERANCE).alias("performance"),
    )


def monthly_network(mart: DataFrame) -> DataFrame:
    """Network totals, unit ratios and number of mart keys per departure month; 197001 holds the placeholder date."""
    return (
        mart.groupBy(year_month("departure_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("mart_keys"), *report_totals())
        .withColumns(unit_ratios())
        .select("month", "mart_keys", "total_ask", "total_passengers", "total_revenue", "total_rpk", "yield", "load_factor", "rask")
    )


def monthly_route_punctuality(ops: DataFrame) -> DataFrame:
    """Punctuality per route and scheduled departure month over the whole history."""
    grouped = ops.withColumn("month", year_month("scheduled_departure")).groupBy(
        "month", "departure_airport", "arrival_airport"
    ).agg(*punctuality_measures())
    return grouped.select(
        "month",
        route_label("departure_airport", "arrival_airport").alias("route"),
        "total_flights",
        "otp",
        "avg_delay",
        "cancelled_flights",
    )


def airport_punctuality(ops: DataFrame) -> DataFrame:
    """Punctuality per departure airport and scheduled departure month."""
    grouped = ops.withColumn("month", year_month("scheduled_departure")).groupBy("departure_airport", "month").agg(
        *punctuality_measures()
    )
    return grouped.select("departure_airport", "month", "total_flights", "otp", "avg_delay", "cancelled_flights")


def aircraft_type_punctuality(ops: DataFrame) -> DataFrame:
    """Punctuality per aircraft type; flights without a type are grouped under ''."""
    grouped = ops.withColumn("aircraft_code", F.coalesce("aircraft_code", F.lit(""))).groupBy("aircraft_code").agg(
        *punctuality_measures()
    )
    return grouped.select("aircraft_code", "total_flights", "otp", "avg_delay", "cancelled_flights")


def flight_metrics_by_flight(flights: DataFrame, mart: DataFrame) -> DataFrame:
    """Each flight beside the mart sums of its number, date and both airports (any aircraft)."""
    sums = mart.groupBy(*FLIGHT_MATCH_KEY).agg(
        F.sum("ask").alias("ask"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("boarded_count").cast("bigint").alias("boarded_count"),
        F.sum("rpk").alias("rpk"),
    )
    fl = flights.select(
        "flight_id", "flight_no", F.to_date("scheduled_departure").alias("departure_date"), "departure_airport", "arrival_airport"
    ).distinct()
    out = fl.join(sums, FLIGHT_MATCH_KEY, "left")
    return out.select(
        "flight_id",
        "flight_no",
        "departure_date",
        "departure_airport",
        "arrival_airport",
        F.coalesce("ask", F.lit(0.0)).alias("ask"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        F.coalesce("boarded_count", F.lit(0)).cast("bigint").alias("boarded_count"),
        F.coalesce("rpk", F.lit(0.0)).alias("rpk"),
    )


def fare_class_revenue(wide_tickets: DataFrame) -> DataFrame:
    """Segments sold, revenue and mean fare per directed route and fare class."""
    return wide_tickets.groupBy("departure_airport", "arrival_airport", "fare_conditions").agg(
        F.count(F.lit(1)).cast("bigint").alias("segments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )


def aircraft_daily_revenue(rollup: DataFrame) -> DataFrame:
    """Revenue per departure date and aircraft type, read from the stored rollup."""
    return rollup.select("departure_date", "aircraft_code", "revenue")


def delay_distribution(ops: DataFrame) -> DataFrame:
    """Flights per route and scheduled month in delay bands.

    early: left before schedule; on_time: 0 to 15 minutes late; late_15_60:
    16 to 60; late_over_60: more; cancelled: newest status exactly
    'Cancelled'; no_departure: neither cancelled nor departed (no actual time).
    """
    delay = F.col("delay_minutes")
    cancelled = F.coalesce(F.col("status") == CANCELLED, F.lit(False))
    live = ~cancelled & delay.isNotNull()
    grouped = ops.withColumn("month", year_month("scheduled_departure")).groupBy(
        "month", "departure_airport", "arrival_airport"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_flights"),
        count_where(live & (delay < 0)).cast("bigint").alias("early"),
        count_where(live & (delay >= 0) & (delay <= 15)).cast("bigint").alias("on_time"),
        count_where(live & (delay > 15) & (delay <= 60)).cast("bigint").alias("late_15_60"),
        count_where(live & (delay > 60)).cast("bigint").alias("late_over_60"),
        count_where(cancelled).cast("bigint").alias("cancelled"),
        count_where(~cancelled & delay.isNull()).cast("bigint").alias("no_departure"),
    )
    return grouped.select(
        "month",
        route_label("departure_airport", "arrival_airport").alias("route"),
        "total_flights",
        "early",
        "on_time",
        "late_15_60",
        "late_over_60",
        "cancelled",
        "no_departure",
    )


def revenue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart keys whose revenue differs between two states of the mart; a key that one of them lacks has 0 there."""
    sides = before.select(*MART_KEY, F.col("revenue").alias("before"), F.lit(None).cast(MART_MONEY).alias("after")).unionByName(
        after.select(*MART_KEY, F.lit(None).cast(MART_MONEY).alias("before"), F.col("revenue").alias("after"))
    )
    sums = [F.coalesce(F.sum(side), F.lit(0)).cast(MART_MONEY).alias(f"revenue_{side}") for side in ("before", "after")]
    return sides.groupBy(*MART_KEY).agg(*sums).where("revenue_before != revenue_after")


def distance_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Routes whose seat-km or passenger-km differ between two states of the mart, with both yields.

    Differences below a billionth are rounding.
    """
    route, measures = ["departure_airport", "arrival_airport"], ("ask", "rpk", "revenue")
    sides = before.withColumn("side", F.lit("before")).unionByName(after.withColumn("side", F.lit("after")))
    sums = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col(m))), F.lit(0)).cast("double").alias(f"{m}_{side}") for m in measures for side in ("before", "after")]
    moved = lambda m: F.abs(F.col(f"{m}_before") - F.col(f"{m}_after")) > 1e-9 * F.greatest(F.abs(f"{m}_before"), F.abs(f"{m}_after"))
    yields = [safe_ratio(F.col(f"revenue_{side}"), F.col(f"rpk_{side}")).alias(f"yield_{side}") for side in ("before", "after")]
    return sides.groupBy(*route).agg(*sums).where(moved("ask") | moved("rpk")).select(
        *route, "ask_before", "ask_after", "rpk_before", "rpk_after", *yields
    )
