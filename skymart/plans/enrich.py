"""Flight enrichment: date, geodesic distance and available seat-kilometres."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.geo import with_geodesic_km
from skymart.functions.time import departure_date
from skymart.operators.joins import BROADCAST_ROW_LIMIT, rows_at_most
from skymart.sources.dimensions import Dimension

RAW_FLIGHT_COLUMNS = [
    "flight_id",
    "flight_no",
    "scheduled_departure",
    "scheduled_arrival",
    "departure_airport",
    "arrival_airport",
    "aircraft_code",
]

ENRICHED_COLUMNS = RAW_FLIGHT_COLUMNS + ["departure_date", "distance_km", "ask", "inserted_at"]
PAIR = ["departure_airport", "arrival_airport"]


def load_time(as_of: dt.datetime | None = None):
    """The load stamp of a run: ``as_of`` or the current UTC time, in whole seconds."""
    stamp = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(stamp.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")


def pair_distances(pairs: DataFrame, airports: Dimension) -> DataFrame:
    """Geodesic distance in km for each directed (departure, arrival) airport pair.

    Codes match the airport dimension by exact text; an unknown code sits at
    (0, 0).  The input is expected to be distinct pairs, so the iteration runs
    once per route rather than once per flight.
    """
    coords = airports.df.select("airport_code", "longitude", "latitude")
    dep = airports.side(coords.select(
        F.col("airport_code").alias("departure_airport"),
        F.col("longitude").alias("__dep_lon"),
        F.col("latitude").alias("__dep_lat"),
    ))
    arr = airports.side(coords.select(
        F.col("airport_code").alias("arrival_airport"),
        F.col("longitude").alias("__arr_lon"),
        F.col("latitude").alias("__arr_lat"),
    ))
    located = (
        pairs.join(dep, "departure_airport", "left")
        .join(arr, "arrival_airport", "left")
        .select(
            *PAIR,
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("__dep_lon", "__dep_lat", "__arr_lon", "__arr_lat")],
        )
    )
    return with_geodesic_km(located, "__dep_lon", "__dep_lat", "__arr_lon", "__arr_lat", "distance_km").select(
        *PAIR, "distance_km"
    )


def route_distance_table(flights: DataFrame, airports: Dimension, small: bool | None = None) -> DataFrame:
    """Distances of the airport pairs that ``flights`` fly, as a lookup side.

    The pairs are collapsed with a map-side aggregate before the shuffle.  The
    table is broadcast only when it is proven small: ``small`` may say so
    already (for instance because the flights themselves were counted);
    otherwise the distinct pairs are counted, with a bounded count, before any
    distance is computed.
    """
    pairs = flights.select(*PAIR).distinct()
    if small is None:
        small = rows_at_most(pairs, BROADCAST_ROW_LIMIT)
    table = pair_distances(pairs, airports)
    return F.broadcast(table) if small else table


def enrich_flights(
    flights: DataFrame,
    airports: Dimension,
    aircrafts: Dimension,
    as_of: dt.datetime | None = None,
    pairs_small: bool | None = None,
) -> DataFrame:
    """Enrich raw schedule rows, one output row per distinct input row.

    Airport and aircraft codes match the dimensions by exact text.  A code the
    airport dimension lacks puts that end at (0, 0); an unknown or null
    aircraft has capacity 0.  ``ask`` is capacity x distance.  Rows that arrive
    at or before departure are kept unchanged.  ``inserted_at`` is one stamp
    for the whole run.  ``pairs_small`` passes on a known size bound of the
    airport pairs (see :func:`route_distance_table`).
    """
    raw = flights.select(*RAW_FLIGHT_COLUMNS).distinct()
    cap = aircrafts.side(aircrafts.df.select("aircraft_code", F.col("capacity").alias("__capacity")))
    out = raw.join(route_distance_table(raw, airports, pairs_small), PAIR, "left").join(cap, "aircraft_code", "left")
    return out.select(
        *RAW_FLIGHT_COLUMNS,
        departure_date("scheduled_departure").alias("departure_date"),
        F.col("distance_km"),
        (F.coalesce(F.col("__capacity"), F.lit(0)).cast("double") * F.col("distance_km")).alias("ask"),
        load_time(as_of).alias("inserted_at"),
    )
