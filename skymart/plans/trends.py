"""Reports that compare: months with months, published with final figures, flown with cancelled flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.labels import MIN_LOAD_FACTOR, classify_performance, route_label
from skymart.functions.numeric import POS_INF
from skymart.functions.time import EPOCH_DATE, epoch_micros, minutes_between, year_month
from skymart.operators.aggregates import count_where, mean_where
from skymart.operators.joins import growing
from skymart.plans.reports import PRICING_TOLERANCE, monthly_economics
from skymart.plans.statuses import CANCELLED, ON_TIME_GRACE_MINUTES, VERSION_ORDER, distinct_flights, latest_status_per_flight

# Differences of ratios below this size come from the order of summation.
SUM_NOISE = 1e-9

MICROS_PER_HOUR = 3_600_000_000


def _change(now: str, before: str) -> Column:
    """``now - before`` without summation noise; null unless both are finite."""
    finite = (F.abs(now) != F.lit(POS_INF)) & (F.abs(before) != F.lit(POS_INF))
    diff = F.col(now) - F.col(before)
    return F.when(finite, F.when(F.abs(diff) < SUM_NOISE, F.lit(0.0)).otherwise(diff))


def route_load_factor_trend(mart: DataFrame) -> DataFrame:
    """Load factor, yield and health class per route and month beside those of the calendar month before.

    A month without a predecessor (a first or interrupted month) has null
    changes and does not count as moved.
    """
    load = F.when(F.abs(F.col("load_factor") - MIN_LOAD_FACTOR) <= SUM_NOISE, F.lit(MIN_LOAD_FACTOR)).otherwise(F.col("load_factor"))
    econ = monthly_economics(mart).select(
        "month",
        "departure_airport",
        "arrival_airport",
        "load_factor",
        "yield",
        classify_performance(F.col("yield"), load, eps=PRICING_TOLERANCE).alias("performance"),
        (F.floor(F.col("month") / 100) * 12 + F.col("month") % 100).alias("__nth"),
    )
    route = Window.partitionBy("departure_airport", "arrival_airport").orderBy("__nth")
    follows = F.lag("__nth").over(route) == F.col("__nth") - 1
    paired = econ.withColumns({f"previous_{c}": F.when(follows, F.lag(c).over(route)) for c in ("load_factor", "yield", "performance")})
    return paired.select(
        "month",
        route_label("departure_airport", "arrival_airport").alias("route"),
        "load_factor",
        "yield",
        "performance",
        "previous_performance",
        _change("load_factor", "previous_load_factor").alias("load_factor_change"),
        _change("yield", "previous_yield").alias("yield_change"),
        F.coalesce(F.col("previous_performance") != F.col("performance"), F.lit(False)).alias("class_moved"),
    )


def fleet_utilisation(enriched: DataFrame) -> DataFrame:
    """Flights, scheduled block hours and seat-kilometres per departure date and aircraft type.

    A flight that does not arrive after it departs counts as a flight of no
    hours.  Flights without an aircraft type are grouped under ''.
    """
    block = F.greatest(epoch_micros("scheduled_arrival") - epoch_micros("scheduled_departure"), F.lit(0))
    return enriched.groupBy("departure_date", F.coalesce("aircraft_code", F.lit("")).alias("aircraft_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        (F.coalesce(F.sum(block), F.lit(0)) / MICROS_PER_HOUR).alias("block_hours"),
        F.sum("ask").alias("total_ask"),
    )


def punctuality_restatement(flights: DataFrame, statuses: DataFrame) -> DataFrame:
    """Punctuality per scheduled month as known at its end beside what is known now.

    The published view of a flight uses only status versions from before the
    first day of the month after its departure.  Both views come from one
    aggregation per flight, so the log is shuffled once.
    """
    month_end = F.add_months(F.trunc("scheduled_departure", "month"), 1).cast("timestamp_ntz")
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    planned = distinct_flights(flights).select("flight_id", "scheduled_departure")
    logged = growing(statuses.select("flight_id", *VERSION_ORDER))
    views = planned.join(logged, "flight_id", "left").groupBy("flight_id", "scheduled_departure").agg(
        F.max(F.when(F.col("updated_at") < month_end, version)).alias("published"),
        F.max(F.when(F.col("updated_at").isNotNull(), version)).alias("final"),
    )
    sides = ("published", "final")
    known = views.select(
        year_month("scheduled_departure").alias("month"),
        *[F.col(f"{s}.status").alias(f"{s}_status") for s in sides],
        *[minutes_between("scheduled_departure", f"{s}.actual_departure").alias(f"{s}_delay") for s in sides],
    )
    same = F.col("published_status").eqNullSafe(F.col("final_status")) & F.col("published_delay").eqNullSafe(F.col("final_delay"))
    flights_total = F.count(F.lit(1))
    return known.groupBy("month").agg(
        flights_total.cast("bigint").alias("total_flights"),
        *[(count_where(F.col(f"{s}_delay") <= ON_TIME_GRACE_MINUTES) / flights_total).alias(f"{s}_otp") for s in sides],
        *[mean_where(F.col(f"{s}_delay").cast("double"), F.col(f"{s}_delay") > 0).alias(f"{s}_avg_delay") for s in sides],
        *[count_where(F.col(f"{s}_status") == CANCELLED).cast("bigint").alias(f"{s}_cancelled") for s in sides],
        count_where(~same).cast("bigint").alias("changed_flights"),
    )


def cancelled_flight_impact(enriched: DataFrame, statuses: DataFrame, tickets: DataFrame) -> DataFrame:
    """Seat-kilometres, segments and revenue of cancelled flights per route and scheduled month.

    Tickets are summed per flight before they meet the schedule, so a flight
    with very many tickets reaches the join as one row.
    """
    sold = tickets.distinct().groupBy("flight_id").agg(F.count(F.lit(1)).alias("segments"), F.sum("amount").alias("amount"))
    latest = latest_status_per_flight(statuses).select("flight_id", "status")
    flown = enriched.join(growing(latest), "flight_id", "left").join(growing(sold), "flight_id", "left")
    cancelled = F.col("status") == CANCELLED
    money = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")
    out = flown.groupBy(year_month("scheduled_departure").alias("month"), "departure_airport", "arrival_airport").agg(
        count_where(cancelled).cast("bigint").alias("cancelled_flights"),
        F.sum(F.when(cancelled, F.col("ask"))).alias("cancelled_ask"),
        F.coalesce(F.sum(F.when(cancelled, F.col("segments"))), F.lit(0)).cast("bigint").alias("cancelled_segments"),
        money(F.when(cancelled, F.col("amount"))).alias("cancelled_revenue"),
        money(F.col("amount")).alias("total_revenue"),
    )
    share = F.col("cancelled_revenue").cast("double") / F.col("total_revenue").cast("double")
    return out.where(F.col("cancelled_flights") > 0).withColumn("revenue_share", F.when(F.col("total_revenue") != 0, share))


def revenue_change_bridge(mart: DataFrame) -> DataFrame:
    """What moved each departure airport's revenue from one calendar month to the next: capacity, load or price.

    The effects add up to the change.  Without seats or passengers in one of
    the months the change has no such parts and is all ``other_effect``.
    """
    nth = F.year("departure_date") * 12 + F.month("departure_date") - 1
    sums = mart.where(F.col("departure_date") != F.lit(EPOCH_DATE).cast("date")).groupBy(nth.alias("nth"), "departure_airport").agg(
        F.sum("ask").alias("ask"), F.sum("rpk").alias("rpk"), F.sum("revenue").alias("revenue")
    )
    # Every month counts once for itself and once as the month before the next one.
    sides = sums.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("nth", F.col("nth") + F.col("later"))
    side = lambda c, later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col(c))), F.lit(0))
    both = sides.groupBy("nth", "departure_airport").agg(
        *[side(c, later).alias(f"{c}{later}") for c in ("ask", "rpk") for later in (0, 1)],
        *[side("revenue", later).cast("decimal(38,2)").alias(name) for later, name in enumerate(("revenue", "previous_revenue"))],
    )
    # One row per calendar month, so it stays small however much the mart holds.
    paired = sides.groupBy("nth").agg(F.countDistinct("later").alias("months")).where("months = 2").select("nth")
    now, before = F.col("revenue").cast("double"), F.col("previous_revenue").cast("double")
    split = (F.col("ask0") != 0) & (F.col("ask1") != 0) & (F.col("rpk0") != 0) & (F.col("rpk1") != 0)
    load = [F.col(f"rpk{i}") / F.col(f"ask{i}") for i in (0, 1)]
    effects = {
        "capacity_effect": F.when(split, (F.col("ask0") - F.col("ask1")) * before / F.col("ask1")),
        "load_effect": F.when(split, F.col("ask0") * (load[0] - load[1]) * before / F.col("rpk1")),
        "price_effect": F.when(split, F.col("rpk0") * (now / F.col("rpk0") - before / F.col("rpk1"))),
        "other_effect": F.when(~split, now - before),
    }
    return both.join(F.broadcast(paired), "nth", "left_semi").select(
        (F.floor(F.col("nth") / 12) * 100 + F.col("nth") % 12 + 1).cast("int").alias("month"),
        "departure_airport",
        "revenue",
        "previous_revenue",
        *[F.when(F.abs(e) >= 0.01, e).otherwise(0.0).alias(name) for name, e in effects.items()],
    )
