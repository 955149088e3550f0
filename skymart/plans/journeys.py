"""Journeys: a ticket's connecting flights seen as one trip from its origin to its destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.time import epoch_micros
from skymart.operators.joins import bounded_broadcast

# Longest stay at an airport that still counts as a connection.
MAX_CONNECTION_HOURS = 24


def journey_revenue(tickets: DataFrame, flights: DataFrame, max_connection_hours: int = MAX_CONNECTION_HOURS) -> DataFrame:
    """Journeys and revenue per true origin and destination.

    A segment continues the journey of the one before it on the ticket if it
    leaves from where that one arrived, within ``max_connection_hours``, and
    does not fly straight back.  Tickets are dealt out by number once; segments,
    journeys and their sums are then formed without another shuffle.
    """
    schedule = flights.select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport").distinct()
    segments = (
        tickets.distinct()
        .join(bounded_broadcast(schedule, bound_by=flights), "flight_id")
        .repartition("ticket_no")
        .groupBy("ticket_no", *schedule.columns)
        .agg(F.sum("amount").alias("amount"))
    )
    trip = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    before = {c: F.lag(c).over(trip) for c in ("scheduled_arrival", "departure_airport", "arrival_airport")}
    stay = epoch_micros("scheduled_departure") - epoch_micros("__from_scheduled_arrival")
    continues = (
        (F.col("departure_airport") == F.col("__from_arrival_airport"))
        & stay.between(0, max_connection_hours * 3_600_000_000)
        & (F.col("arrival_airport") != F.col("__from_departure_airport"))
    )
    starts = F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)
    numbered = segments.withColumns({f"__from_{c}": v for c, v in before.items()}).withColumn("__starts", starts)
    numbered = numbered.withColumn("__journey", F.sum("__starts").over(trip))
    order = [F.col("scheduled_departure"), F.col("flight_id")]
    journeys = numbered.groupBy("ticket_no", "__journey").agg(
        F.min(F.struct(*order, "departure_airport"))["departure_airport"].alias("origin"),
        F.max(F.struct(*order, "arrival_airport"))["arrival_airport"].alias("destination"),
        F.count(F.lit(1)).alias("__segments"),
        F.sum("amount").alias("amount"),
    )
    return journeys.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).cast("bigint").alias("journeys"),
        F.count(F.when(F.col("__segments") > 1, 1)).cast("bigint").alias("connecting_journeys"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def one_stop_connections(flights: DataFrame, least_minutes: int = 45, most_minutes: int = 240) -> DataFrame:
    """Pairs of scheduled flights that connect two airports by one stop, per origin and destination.

    Flights meet by airport and by slice of time as long as the longest wait, so
    a busy hub is spread over many keys and only flights of neighbouring slices
    are compared.  Pairs are summed before they are shuffled.
    """
    minute = 60_000_000
    planned = flights.distinct().where("scheduled_arrival > scheduled_departure").select(
        "departure_airport", "arrival_airport", epoch_micros("scheduled_departure").alias("departs"), epoch_micros("scheduled_arrival").alias("arrives")
    )
    part = lambda time: F.floor(time / (most_minutes * minute))
    earliest, latest = F.col("arrives") + least_minutes * minute, F.col("arrives") + most_minutes * minute
    first = planned.select(
        F.col("departure_airport").alias("origin"), F.col("arrival_airport").alias("hub"), F.col("departs").alias("left"),
        earliest.alias("earliest"), latest.alias("latest"), F.explode(F.sequence(part(earliest), part(latest))).alias("slice"),
    )
    second = planned.select(
        F.col("departure_airport").alias("hub"), F.col("arrival_airport").alias("destination"), "departs", "arrives", part(F.col("departs")).alias("slice")
    )
    pairs = first.join(second, ["hub", "slice"]).where("departs BETWEEN earliest AND latest AND destination != origin")
    by_hub = pairs.groupBy("origin", "destination", "hub").agg(F.count(F.lit(1)).alias("pairs"), F.min(F.col("arrives") - F.col("left")).alias("fastest"))
    markets = by_hub.groupBy("origin", "destination").agg(
        F.sum("pairs").alias("connections"),
        F.count(F.lit(1)).alias("hubs"),
        F.min(F.struct(-F.col("pairs"), "hub"))["hub"].alias("top_hub"),
        (F.min("fastest") / (60 * minute)).alias("fastest_hours"),
    )
    direct = planned.groupBy(F.col("departure_airport").alias("origin"), F.col("arrival_airport").alias("destination")).agg(F.count(F.lit(1)).alias("direct_flights"))
    return markets.join(direct, ["origin", "destination"], "left").fillna(0, ["direct_flights"])
