"""Reports on single aircraft: how well each is used, how delays travel with it, and what caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.time import epoch_micros, minutes_between, year_month
from skymart.operators.dedup import latest_per_key
from skymart.operators.joins import growing
from skymart.plans.statuses import ON_TIME_GRACE_MINUTES

MICROS_PER_HOUR = 3_600_000_000

# Minutes that an aircraft needs on the ground between two flights.
TURNAROUND_MINUTES = 30

# Delay that no reported cause accounts for.
UNEXPLAINED = "unexplained"


def with_airframe(ops: DataFrame, assignments: DataFrame) -> DataFrame:
    """Flights that have an airframe, with the one of their newest plan."""
    planned = latest_per_key(assignments.select("flight_id", "airframe_id", "assigned_at"), ["flight_id"], ["assigned_at", "airframe_id"])
    return ops.join(growing(planned.select("flight_id", "airframe_id")), "flight_id")


def airframe_utilisation(ops: DataFrame, assignments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Flights, hours, revenue and positioning moves per airframe and scheduled month.

    Only flights with both actual times count, the arrival after the
    departure.  An airframe that leaves from another airport than the one where
    its flight before arrived was moved in between, also across months.
    """
    block = epoch_micros("actual_arrival") - epoch_micros("actual_departure")
    operated = with_airframe(ops.where("actual_arrival > actual_departure"), assignments)
    sold = tickets.distinct().groupBy("flight_id").agg(F.sum("amount").alias("amount"))
    order = Window.partitionBy("airframe_id").orderBy("actual_departure", "flight_id")
    moved = F.lag("flight_id").over(order).isNotNull() & ~F.lag("arrival_airport").over(order).eqNullSafe(F.col("departure_airport"))
    flown = operated.join(growing(sold), "flight_id", "left").withColumn("moved", moved)
    return flown.groupBy(year_month("scheduled_departure").alias("month"), "airframe_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct(F.to_date("actual_departure")).alias("days_flown"),
        (F.sum(block) / MICROS_PER_HOUR).alias("block_hours"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count_if("moved").alias("relocations"),
    ).select(
        "month", "airframe_id", "flights", "days_flown", "block_hours", "revenue",
        (F.col("revenue").cast("double") / F.col("block_hours")).alias("revenue_per_hour"), "relocations",
    )


def knock_on_delays(ops: DataFrame, assignments: DataFrame, turnaround: int = TURNAROUND_MINUTES) -> DataFrame:
    """Chains of flights of one airframe in which each flight was late because the one before it arrived late.

    The part of a delay that was handed on is the time by which the arrival
    before it and ``turnaround`` minutes overran the schedule, at most the
    flight's own delay.  A chain begins with a flight that took over nothing.
    """
    flown = with_airframe(ops.where(F.col("actual_departure").isNotNull()), assignments)
    order = Window.partitionBy("airframe_id").orderBy("scheduled_departure", "flight_id")
    overrun = minutes_between("scheduled_departure", "arrived") + turnaround
    knock_on = F.when(F.col("arrived").isNull(), 0).otherwise(F.greatest(F.least(overrun, "delay_minutes"), F.lit(0)))
    chained = (
        flown.withColumn("arrived", F.lag("actual_arrival").over(order))
        .withColumn("knock_on", knock_on)
        .withColumn("chain", F.sum(F.when(F.col("knock_on") == 0, 1).otherwise(0)).over(order))
    )
    flight = F.struct("scheduled_departure", "flight_id", "departure_airport", "delay_minutes")
    chains = chained.groupBy("airframe_id", "chain").agg(
        F.min(flight).alias("first"), F.max(flight).alias("last"), (F.count(F.lit(1)) - 1).alias("hit_flights"), F.sum("knock_on").alias("knock_on_minutes")
    )
    return chains.where("hit_flights > 0").select(
        "first.flight_id", "airframe_id", "first.departure_airport", "first.delay_minutes", F.col("last.flight_id").alias("last_flight_id"),
        "hit_flights", "knock_on_minutes",
    )


def delay_causes(ops: DataFrame, reasons: DataFrame) -> DataFrame:
    """Minutes of late departures by reported cause, per scheduled month and departure airport.

    Of several reports of one cause for a flight the newest counts.  A flight's
    delay is shared among its causes by their minutes; without any, it stays
    unexplained.  So the minutes of all rows add up to those of all late flights.
    """
    late = ops.where(F.col("delay_minutes") > ON_TIME_GRACE_MINUTES).select(
        "flight_id", year_month("scheduled_departure").alias("month"), "departure_airport", F.col("delay_minutes").alias("delay")
    )
    named = reasons.select("flight_id", F.lower(F.trim("reason")).alias("reason"), "reported_at", "minutes").where("reason IS NOT NULL")
    newest = latest_per_key(named, ["flight_id", "reason"], ["reported_at", "minutes"]).where("minutes > 0")
    weights = newest.withColumn("share", F.col("minutes") / F.sum("minutes").over(Window.partitionBy("flight_id")))
    shared = late.join(growing(weights.select("flight_id", "reason", "share")), "flight_id", "left")
    return shared.groupBy("month", "departure_airport", F.coalesce("reason", F.lit(UNEXPLAINED)).alias("reason")).agg(
        F.count(F.lit(1)).alias("late_flights"), F.sum(F.col("delay") * F.coalesce("share", F.lit(1.0))).alias("delay_minutes")
    )
