"""Wide ticket and boarding tables: facts with their flight's columns copied in.

A fact whose flight (or, for a pass, whose ticket) is unknown keeps its own
columns and receives stand-in defaults: '' for texts, 0 for numbers and
1970-01-01 for dates and times.  It is never dropped, so revenue and traffic
of orphans stay visible on the placeholder date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.time import epoch_date, epoch_timestamp, year_month
from skymart.operators.joins import any_per_key, bounded_broadcast, fill_missed, growing, lookup, tasks_for

SEGMENT = ["flight_id", "ticket_no"]
TICKET_COLUMNS = ["ticket_no", "flight_id", "flight_no", "fare_conditions", "amount"]
PASS_COLUMNS = ["ticket_no", "flight_id", "flight_no", "boarding_no", "seat_no"]

# Flight columns copied onto each ticket, with the value a missed lookup gives.
TICKET_FLIGHT_DEFAULTS = {
    "scheduled_departure": epoch_timestamp,
    "scheduled_arrival": epoch_timestamp,
    "departure_airport": lambda: F.lit(""),
    "arrival_airport": lambda: F.lit(""),
    "aircraft_code": lambda: F.lit(""),
    "departure_date": epoch_date,
    "distance_km": lambda: F.lit(0.0),
    "ask": lambda: F.lit(0.0),
}

PASS_FLIGHT_DEFAULTS = {
    "scheduled_departure": epoch_timestamp,
    "departure_airport": lambda: F.lit(""),
    "arrival_airport": lambda: F.lit(""),
    "aircraft_code": lambda: F.lit(""),
    "departure_date": epoch_date,
    "distance_km": lambda: F.lit(0.0),
}

WIDE_TICKET_COLUMNS = TICKET_COLUMNS + list(TICKET_FLIGHT_DEFAULTS) + ["departure_month"]
WIDE_PASS_COLUMNS = PASS_COLUMNS + ["fare_conditions", "amount"] + list(PASS_FLIGHT_DEFAULTS) + ["departure_month"]


def flight_side(enriched: DataFrame, columns, broadcast_limit: int | None = None) -> DataFrame:
    """The enriched flights reduced to ``columns`` as the build side of a join on ``flight_id``.

    Broadcast only after a bounded count proves it small; otherwise the join
    is a shuffled sort-merge join.  Enriched flights are unique per flight_id.
    """
    side = enriched.select("flight_id", *columns)
    if broadcast_limit is None:
        return bounded_broadcast(side)
    return bounded_broadcast(side, broadcast_limit)


def widen_tickets(tickets: DataFrame, enriched: DataFrame, flights_side: DataFrame | None = None) -> DataFrame:
    """One row per distinct ticket row with its flight's schedule, airports, aircraft, distance and ASK."""
    side = flights_side if flights_side is not None else flight_side(enriched, list(TICKET_FLIGHT_DEFAULTS))
    return place_tickets(tickets.select(*TICKET_COLUMNS).distinct(), side)


def place_tickets(tickets: DataFrame, side: DataFrame) -> DataFrame:
    """The wide rows of ``tickets`` that are known to be distinct; ``side`` has the columns of their flights."""
    wide = lookup(tickets.select(*TICKET_COLUMNS), side, "flight_id", "__flight_hit")
    wide = fill_missed(wide, "__flight_hit", {c: d() for c, d in TICKET_FLIGHT_DEFAULTS.items()})
    return wide.withColumn("departure_month", year_month("departure_date")).select(*WIDE_TICKET_COLUMNS)


def ticket_segments(tickets: DataFrame) -> DataFrame:
    """One row per (flight_id, ticket_no) with the fare and amount of one of its ticket rows."""
    return any_per_key(tickets, ["flight_id", "ticket_no"], ["fare_conditions", "amount"])


def widen_boarding_passes(
    passes: DataFrame,
    tickets: DataFrame,
    enriched: DataFrame,
    flights_side: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct pass with its ticket's fare and amount and its flight's columns.

    The flight is reached through the matched ticket row's flight_id, so a
    pass without a ticket gets the defaults even if its flight exists.
    """
    side = flights_side if flights_side is not None else flight_side(enriched, list(PASS_FLIGHT_DEFAULTS))
    return place_passes(passes.select(*PASS_COLUMNS).distinct(), tickets, side)


def place_passes(passes: DataFrame, tickets: DataFrame, side: DataFrame) -> DataFrame:
    """The wide rows of ``passes`` that are known to be distinct; ``side`` has the columns of their flights."""
    segments = growing(ticket_segments(tickets))
    return _place_fared(lookup(passes.select(*PASS_COLUMNS), segments, SEGMENT, "__ticket_hit"), side)


def _place_fared(passes: DataFrame, side: DataFrame) -> DataFrame:
    """The wide rows of passes that have their ticket's fare and amount, if ``__ticket_hit`` says that there is one."""
    wide = lookup(passes, side.select("flight_id", *PASS_FLIGHT_DEFAULTS), "flight_id", "__flight_hit")
    wide = wide.withColumn("__flight_hit", F.col("__flight_hit") & F.col("__ticket_hit"))
    wide = fill_missed(wide, "__ticket_hit", {"fare_conditions": F.lit(""), "amount": F.lit(0).cast("decimal(10,2)")})
    wide = fill_missed(wide, "__flight_hit", {c: d() for c, d in PASS_FLIGHT_DEFAULTS.items()})
    return wide.withColumn("departure_month", year_month("departure_date")).select(*WIDE_PASS_COLUMNS)


def clustered_tickets(tickets: DataFrame, enriched: DataFrame, flights_side: DataFrame | None = None) -> DataFrame:
    """``widen_tickets`` for storing: rows of one flight come out together.

    Tickets are dealt out once, by ranges of flight and ticket, while they are
    still narrow.  Repeats meet there, and a flight with very many rows is
    still split.
    """
    distinct = tickets.select(*TICKET_COLUMNS).repartitionByRange(tasks_for(tickets), *SEGMENT).distinct()
    side = flights_side if flights_side is not None else flight_side(enriched, list(TICKET_FLIGHT_DEFAULTS))
    return place_tickets(distinct, side)


def clustered_passes(passes: DataFrame, tickets: DataFrame, enriched: DataFrame, flights_side: DataFrame | None = None) -> DataFrame:
    """``widen_boarding_passes`` for storing: passes and tickets are dealt out once and together, as in ``clustered_tickets``."""
    fare = F.struct("fare_conditions", "amount")
    none = {c: F.lit(None).cast(passes.schema[c].dataType).alias(c) for c in PASS_COLUMNS if c not in SEGMENT}
    rows = passes.select(*PASS_COLUMNS).unionByName(tickets.select(*SEGMENT, *none.values(), fare.alias("__fare")), allowMissingColumns=True)
    rows = rows.repartitionByRange(tasks_for(passes, tickets), *SEGMENT).withColumn("__any", F.max("__fare").over(Window.partitionBy(*SEGMENT)))
    # As in a join, a pass without flight or ticket number has no ticket.
    found = F.when(F.col("flight_id").isNotNull() & F.col("ticket_no").isNotNull(), F.col("__any"))
    fared = rows.where("__fare IS NULL").select(*PASS_COLUMNS, found.alias("__any")).distinct()
    fared = fared.select(*PASS_COLUMNS, "__any.*", F.col("__any").isNotNull().alias("__ticket_hit"))
    side = flights_side if flights_side is not None else flight_side(enriched, list(PASS_FLIGHT_DEFAULTS))
    return _place_fared(fared, side)
