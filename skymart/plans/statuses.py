"""Versioned flight statuses and the per-flight operations table.

Statuses are an append-only log: an update is a new row and the version with
the greatest ``updated_at`` wins.  Ties on ``updated_at`` go to the greatest
(status, actual_departure, actual_arrival), nulls lowest, so the winner does
not depend on arrival order or on how the log was split into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.time import departure_date, minutes_between
from skymart.operators.dedup import latest_per_key
from skymart.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from skymart.plans.enrich import load_time

STATUS_COLUMNS = [
    "flight_id",
    "flight_no",
    "scheduled_departure",
    "status",
    "actual_departure",
    "actual_arrival",
    "updated_at",
]
VERSION_ORDER = ["updated_at", "status", "actual_departure", "actual_arrival"]

# Departures at most this many minutes late count as on time.
ON_TIME_GRACE_MINUTES = 15

# The status value that marks a cancelled flight, compared exactly.
CANCELLED = "Cancelled"


def ingest_statuses(statuses: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Status rows as stored: input columns unchanged plus the departure date.

    A missing ``updated_at`` becomes the load time of the run.
    """
    return statuses.select(
        "flight_id",
        "flight_no",
        "scheduled_departure",
        "status",
        "actual_departure",
        "actual_arrival",
        F.coalesce(F.col("updated_at"), load_time(as_of)).alias("updated_at"),
        departure_date("scheduled_departure").alias("departure_date"),
    )


def latest_flight_status(stored: DataFrame) -> DataFrame:
    """Newest version per (flight_no, departure_date), the replacing-merge key."""
    if "departure_date" not in stored.columns:
        stored = stored.withColumn("departure_date", departure_date("scheduled_departure"))
    latest = latest_per_key(
        stored.select("flight_no", "departure_date", "flight_id", "scheduled_departure", *VERSION_ORDER[1:], "updated_at"),
        ["flight_no", "departure_date"],
        VERSION_ORDER + ["flight_id", "scheduled_departure"],
    )
    return latest.select(
        "flight_no",
        "departure_date",
        "flight_id",
        "scheduled_departure",
        "status",
        "actual_departure",
        "actual_arrival",
        "updated_at",
    )


def latest_status_per_flight(statuses: DataFrame) -> DataFrame:
    """Newest version per flight_id, with all seven status columns."""
    return latest_per_key(
        statuses.select(*STATUS_COLUMNS),
        ["flight_id"],
        VERSION_ORDER + ["scheduled_departure", "flight_no"],
    ).select(*STATUS_COLUMNS)


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct schedule row (copies of a flight share its flight_id)."""
    return flights.distinct()


def statuses_of(statuses: DataFrame, flights: DataFrame, small: bool) -> DataFrame:
    """The versions of the given flights only, taken from the log before any are merged; ``small`` says that the flights are few."""
    ids = flights.select("flight_id").distinct()
    return statuses.join(F.broadcast(ids) if small else ids.hint("merge"), "flight_id", "left_semi")


def flight_operations(flights: DataFrame, statuses: DataFrame, broadcast_limit: int | None = None, bound_by: DataFrame | None = None) -> DataFrame:
    """One row per flight with its newest status and departure delay.

    Flights without a status keep null status columns.  ``delay_minutes``
    counts minute boundaries from scheduled to actual departure; ``on_time``
    is a delay of at most the grace period (false without an actual time).
    ``bound_by`` is a table known to have at least one row per flight of ``statuses``.
    """
    latest = latest_status_per_flight(statuses).select("flight_id", "status", "actual_departure", "actual_arrival")
    limit = BROADCAST_ROW_LIMIT if broadcast_limit is None else broadcast_limit
    latest = bounded_broadcast(latest, limit, bound_by=statuses if bound_by is None else bound_by)
    ops = distinct_flights(flights).join(latest, "flight_id", "left")
    delay = minutes_between("scheduled_departure", "actual_departure")
    return ops.select(
        "flight_id",
        "flight_no",
        "departure_airport",
        "arrival_airport",
        departure_date("scheduled_departure").alias("departure_date"),
        "status",
        "actual_departure",
        "actual_arrival",
        delay.alias("delay_minutes"),
        F.coalesce(delay <= ON_TIME_GRACE_MINUTES, F.lit(False)).alias("on_time"),
        "aircraft_code",
        "scheduled_departure",
    )


OPERATIONS_COLUMNS = [
    "flight_id",
    "flight_no",
    "departure_airport",
    "arrival_airport",
    "departure_date",
    "status",
    "actual_departure",
    "actual_arrival",
    "delay_minutes",
    "on_time",
]
