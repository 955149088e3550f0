"""Composition of the batch pipeline from one landing folder of sources.

``Pipeline`` wires the stages lazily: nothing runs until a result is used.
Every stage is a pure DataFrame function, so the same stages serve batch
builds, incremental batches and the reports.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.time import EPOCH_DATE
from skymart.operators.joins import BROADCAST_ROW_LIMIT, rows_at_most
from skymart.plans import mart as mart_plan
from skymart.plans.enrich import enrich_flights
from skymart.plans.reports import in_window
from skymart.plans.statuses import flight_operations, statuses_of
from skymart.plans.wide import TICKET_FLIGHT_DEFAULTS, widen_boarding_passes, widen_tickets
from skymart.sources.dimensions import Dimension, aircraft_dimension, airport_dimension
from skymart.sources.tables import Sources


def scheduled_within(flights: DataFrame, window: tuple[str, str]) -> DataFrame:
    """Flights scheduled to depart in ``[start, end)``."""
    start, end = (F.lit(day).cast("timestamp_ntz") for day in window)
    return flights.where((F.col("scheduled_departure") >= start) & (F.col("scheduled_departure") < end))


class Pipeline:
    """The pipeline's stages over one set of sources."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: dt.datetime | None = None,
        broadcast_limit: int = BROADCAST_ROW_LIMIT,
        workspace: str | None = None,
        window: tuple[str, str] | None = None,
    ):
        """``window`` = (start, end) keeps flights departing in ``[start, end)`` and the facts of those flights.

        The restriction reaches the scans, before any fact is deduplicated or
        shuffled.  A window over the 1970 placeholder date needs facts without
        a flight and therefore restricts nothing.
        """
        self.spark = spark
        self.workspace = workspace
        self.sources = Sources(spark, source_dir)
        self.window = None if window is None or window[0] <= EPOCH_DATE < window[1] else window
        self.as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.broadcast_limit = broadcast_limit

    @cached_property
    def airports(self) -> Dimension:
        return airport_dimension(self.sources.airports)

    @cached_property
    def aircrafts(self) -> Dimension:
        return aircraft_dimension(self.sources.aircrafts)

    @cached_property
    def flights(self) -> DataFrame:
        """Raw flights, of the window if there is one."""
        if self.window is None:
            return self.sources.flights
        return scheduled_within(self.sources.flights, self.window)

    def _facts(self, name: str) -> DataFrame:
        """Raw facts, of the window's flights if there is a window."""
        facts = getattr(self.sources, name)
        if self.window is None:
            return facts
        ids = self.flights.select("flight_id").distinct()
        return facts.join(F.broadcast(ids) if self.flights_small else ids, "flight_id", "left_semi")

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched flights; stored once in the workspace when one is given.

        Storing them cuts the lineage: the distance computation runs once, and
        the three feeds that read flights scan a small table instead of
        re-planning the enrichment.
        """
        enriched = enrich_flights(self.flights, self.airports, self.aircrafts, self.as_of, self.flights_small)
        if self.workspace is None:
            return enriched
        path = f"{self.workspace.rstrip('/')}/flights_enriched"
        enriched.sortWithinPartitions("flight_no", "departure_date").write.mode("overwrite").parquet(path)
        return self.spark.read.schema(enriched.schema).parquet(path)

    @cached_property
    def flights_small(self) -> bool:
        """Whether the schedule is proven small enough to broadcast.

        Counting raw rows needs no shuffle; the raw count bounds both the distinct flights and the airport pairs they fly.
        Beyond the limit, the distinct flights are counted exactly.
        """
        flights = self.flights
        if rows_at_most(flights, self.broadcast_limit):
            return True
        return rows_at_most(flights.select("flight_id").distinct(), self.broadcast_limit)

    @cached_property
    def flight_side(self) -> DataFrame:
        """Enriched flights as the build side of every fact-to-flight join.

        One projection serves tickets and passes alike, so a broadcast of it is
        built once and reused by both joins.
        """
        side = self.enriched.select("flight_id", *TICKET_FLIGHT_DEFAULTS)
        return F.broadcast(side) if self.flights_small else side

    @cached_property
    def wide_tickets(self) -> DataFrame:
        return widen_tickets(self._facts("ticket_flights"), self.enriched, self.flight_side)

    @cached_property
    def scheduled_tickets(self) -> DataFrame:
        """Wide tickets for reports on money alone: distance and seat-kilometres are left at 0, so none is computed."""
        plain = self.flights.distinct().withColumns(
            {"departure_date": F.to_date("scheduled_departure"), "distance_km": F.lit(0.0), "ask": F.lit(0.0)}
        )
        side = plain.select("flight_id", *TICKET_FLIGHT_DEFAULTS)
        return widen_tickets(self._facts("ticket_flights"), plain, F.broadcast(side) if self.flights_small else side)

    @cached_property
    def wide_passes(self) -> DataFrame:
        return widen_boarding_passes(
            self._facts("boarding_passes"),
            self._facts("ticket_flights"),
            self.enriched,
            self.flight_side,
        )

    @cached_property
    def deltas(self) -> DataFrame:
        deltas = mart_plan.mart_deltas(self.enriched, self.wide_tickets, self.wide_passes)
        # A pass without a ticket lies on the placeholder date even if its flight is in the window.
        return deltas if self.window is None else deltas.where(in_window("departure_date", *self.window))

    @cached_property
    def mart(self) -> DataFrame:
        return mart_plan.flight_metrics(self.deltas)

    @cached_property
    def rollup(self) -> DataFrame:
        return mart_plan.aircraft_daily_rollup(self.mart)

    @cached_property
    def operations(self) -> DataFrame:
        """Flights with their newest status; a window's flights are picked out of the log before its versions are merged."""
        if self.window is None:
            return flight_operations(self.flights, self.sources.flight_statuses, self.broadcast_limit)
        statuses = statuses_of(self.sources.flight_statuses, self.flights, self.flights_small)
        return flight_operations(self.flights, statuses, self.broadcast_limit, bound_by=self.flights)
