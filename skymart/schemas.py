"""Declared schemas of the source feeds and of the tables the pipeline stores.

Sources are always read with these schemas (never inferred), so a feed whose
physical types drift fails at read time instead of silently changing results.
Timestamps are zone-less (``timestamp_ntz``) and interpreted as UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MART_MONEY = DecimalType(18, 2)
TOTAL_MONEY = DecimalType(38, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AIRCRAFTS = _struct(
    ("aircraft_code", StringType()),
    ("model", StringType()),
    ("range", IntegerType()),
    ("capacity", IntegerType()),
)

AIRPORTS = _struct(
    ("airport_code", StringType()),
    ("airport_name", StringType()),
    ("city", StringType()),
    ("longitude", FloatType()),
    ("latitude", FloatType()),
    ("timezone", StringType()),
)

FLIGHTS = _struct(
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("scheduled_departure", TimestampNTZType()),
    ("scheduled_arrival", TimestampNTZType()),
    ("departure_airport", StringType()),
    ("arrival_airport", StringType()),
    ("aircraft_code", StringType()),
)

FLIGHT_STATUSES = _struct(
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("scheduled_departure", TimestampNTZType()),
    ("status", StringType()),
    ("actual_departure", TimestampNTZType()),
    ("actual_arrival", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

TICKET_FLIGHTS = _struct(
    ("ticket_no", LongType()),
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("fare_conditions", StringType()),
    ("amount", MONEY),
)

BOARDING_PASSES = _struct(
    ("ticket_no", LongType()),
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("boarding_no", IntegerType()),
    ("seat_no", StringType()),
)

AIRFRAME_ASSIGNMENTS = _struct(("flight_id", LongType()), ("airframe_id", LongType()), ("assigned_at", TimestampNTZType()))

DELAY_REASONS = _struct(("flight_id", LongType()), ("reason", StringType()), ("minutes", IntegerType()), ("reported_at", TimestampNTZType()))

QUERY_LOG = _struct(
    ("event_time", TimestampNTZType()),
    ("query", StringType()),
    ("user", StringType()),
    ("is_initial_query", BooleanType()),
    ("type", StringType()),
    ("query_id", StringType()),
    ("query_duration_ms", LongType()),
    ("read_rows", LongType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "aircrafts": AIRCRAFTS,
    "airports": AIRPORTS,
    "flights": FLIGHTS,
    "flight_statuses": FLIGHT_STATUSES,
    "ticket_flights": TICKET_FLIGHTS,
    "boarding_passes": BOARDING_PASSES,
    "airframe_assignments": AIRFRAME_ASSIGNMENTS,
    "delay_reasons": DELAY_REASONS,
    "query_log": QUERY_LOG,
}

# Columns that the stored flights, tickets and passes have beside their own.
_SCHEDULE = [("scheduled_departure", TimestampNTZType()), ("scheduled_arrival", TimestampNTZType())]
_ROUTE = [("departure_airport", StringType()), ("arrival_airport", StringType()), ("aircraft_code", StringType())]
_DISTANCE = [("departure_date", DateType()), ("distance_km", DoubleType())]
_ASK, _MONTH = ("ask", DoubleType()), ("departure_month", IntegerType())
ENRICHED_FLIGHTS = StructType([*FLIGHTS, *_struct(*_DISTANCE, _ASK, ("inserted_at", TimestampNTZType()))])
WIDE_TICKETS = StructType([*TICKET_FLIGHTS, *_struct(*_SCHEDULE, *_ROUTE, *_DISTANCE, _ASK, _MONTH)])
WIDE_PASSES = StructType(
    [*BOARDING_PASSES, *_struct(("fare_conditions", StringType()), ("amount", MONEY), _SCHEDULE[0], *_ROUTE, *_DISTANCE, _MONTH)]
)

# Key of the additive route-economics mart and its four measures.
MART_KEY = ["departure_date", "departure_airport", "arrival_airport", "aircraft_code", "flight_no"]
MART_MEASURES = ["ask", "revenue", "boarded_count", "rpk"]

FLIGHT_METRICS = _struct(
    ("departure_date", DateType()),
    ("departure_airport", StringType()),
    ("arrival_airport", StringType()),
    ("aircraft_code", StringType()),
    ("flight_no", StringType()),
    ("ask", DoubleType()),
    ("revenue", MART_MONEY),
    ("boarded_count", LongType()),
    ("rpk", DoubleType()),
)

# The mart pre-summed by departure date and aircraft type.
ROLLUP_KEY = ["departure_date", "aircraft_code"]
