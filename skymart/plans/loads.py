"""Stored tables of the pipeline and the jobs that load and rebuild them.

A ``Warehouse`` is a folder holding every table of one deployment.  Loads are
replay-safe: raw layers keep each load batch in its own partition and replace
it when the same batch is loaded again; derived tables are replaced as a
whole.  Reads of the versioned and additive tables go through their merge
(newest version, summed deltas), so readers never see repeats.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.plans import mart as mart_plan
from skymart.plans.enrich import ENRICHED_COLUMNS, enrich_flights
from skymart.plans.stored_mart import CAPACITY, REVENUE, TRAFFIC, StoredMart, flight_parts
from skymart.plans.statuses import ingest_statuses, latest_flight_status
from skymart.plans.wide import PASS_COLUMNS, SEGMENT, TICKET_COLUMNS, WIDE_PASS_COLUMNS, WIDE_TICKET_COLUMNS, clustered_passes, clustered_tickets
from skymart.schemas import (
    AIRCRAFTS,
    AIRPORTS,
    BOARDING_PASSES,
    FLIGHT_METRICS,
    FLIGHT_STATUSES,
    FLIGHTS,
    TICKET_FLIGHTS,
)
from skymart.sources.dimensions import Dimension, aircraft_dimension, airport_dimension
from skymart.sources.published import exists, newest, publish
from skymart.sources.sinks import append_batch, overwrite_snapshot, read_table, replace_batches
from skymart.sources.tables import Sources, batch_fingerprint


# The batch that a load writes when it rebuilds a derived table from all raw rows.
REBUILT = "rebuilt"


class LoadOrderError(RuntimeError):
    """A load stage did not reach its wide table, so later stages must wait."""


class Warehouse:
    """Paths and readers of the pipeline's stored tables under ``root``.

    All tables, deltas, snapshots and stream checkpoints of one time lie in a
    generation folder.  A full reload fills a new generation and then switches
    to it, so nothing of an earlier one can show through.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = newest(spark, f"{self.root}/published") or "first"

    def path(self, name: str) -> str:
        return f"{self.root}/{self.generation}/{name}"

    def new_generation(self) -> Warehouse:
        """An empty warehouse beside this one's tables; ``switch_to`` makes it the current one."""
        fresh = Warehouse(self.spark, self.root)
        fresh.generation = uuid.uuid4().hex[:12]
        return fresh

    def switch_to(self, other: Warehouse) -> None:
        """From now on readers take the tables of ``other``; until this one step they see the old ones."""
        publish(self.spark, f"{self.root}/published", other.generation)
        self.generation = other.generation

    def exists(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    @property
    def mart(self) -> StoredMart:
        """The mart that deliveries keep current."""
        return StoredMart(self.spark, self.path("mart_versions"))

    def read(self, name: str, schema=None) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    # Dimensions -------------------------------------------------------------

    def store_dimension(self, dim: Dimension, name: str) -> Dimension:
        overwrite_snapshot(dim.df, self.path(f"dims/{name}"))
        return Dimension(self.read(f"dims/{name}"), dim.key, dim.rows)

    def dimension(self, name: str) -> Dimension:
        loader = airport_dimension if name == "airports" else aircraft_dimension
        schema = AIRPORTS if name == "airports" else AIRCRAFTS
        return loader(self.read(f"dims/{name}", schema))

    # Raw layers -------------------------------------------------------------

    def append_raw(self, name: str, df: DataFrame, batch_id: str) -> None:
        append_batch(df.distinct(), self.path(f"raw/{name}"), batch_id)

    def raw(self, name: str) -> DataFrame:
        schema = {"flights": FLIGHTS, "ticket_flights": TICKET_FLIGHTS, "boarding_passes": BOARDING_PASSES}[name]
        return self.read(f"raw/{name}").select(*schema.fieldNames())

    def raw_rows(self, name: str) -> int:
        """The number of different raw rows; a batch has no repeats in itself, so those of a single one are only counted."""
        raw = self.raw(name)
        single = self.read(f"raw/{name}").select("batch_id").distinct().count() == 1
        return (raw if single else raw.distinct()).count()


def load_dimensions(sources: Sources, wh: Warehouse) -> tuple[Dimension, Dimension]:
    """Check and store both dimension snapshots; return them as stored."""
    airports = wh.store_dimension(airport_dimension(sources.airports), "airports")
    aircrafts = wh.store_dimension(aircraft_dimension(sources.aircrafts), "aircrafts")
    return airports, aircrafts


def load_flights(
    wh: Warehouse,
    flights: DataFrame,
    airports: Dimension,
    aircrafts: Dimension,
    batch_id: str,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Append a schedule batch to the raw layer and rebuild the enriched flights.

    The enriched table is written sorted by flight number and date so range
    filters on them skip row groups.  The stored row count must equal the
    distinct raw rows, or the load fails.
    """
    wh.append_raw("flights", flights, batch_id)
    raw = wh.raw("flights")
    enriched = enrich_flights(raw, airports, aircrafts, as_of)
    write_flights(wh, enriched)
    stored = wh.read("flights").select(*ENRICHED_COLUMNS)
    raw_rows, stored_rows = raw.distinct().count(), stored.count()
    if raw_rows != stored_rows:
        raise LoadOrderError(f"enriched flights hold {stored_rows} rows for {raw_rows} distinct raw rows")
    return stored


def write_flights(wh: Warehouse, enriched: DataFrame) -> None:
    """Replace the enriched flights, all streamed batches included, by one rebuilt batch."""
    replace_batches(enriched, wh.path("flights"), REBUILT, sort_by=["flight_no", "departure_date"])


def write_wide(wide: DataFrame, path: str) -> None:
    """Replace a wide table by one rebuilt batch, by departure month; ``wide`` has the rows of one flight together."""
    replace_batches(wide, path, REBUILT, partition_by=["departure_month"], sort_by=SEGMENT)


def load_tickets(wh: Warehouse, tickets: DataFrame, batch_id: str, copy_raw: bool = False) -> DataFrame:
    """Append a ticket batch to the raw layer and rebuild the wide ticket table; ``copy_raw`` as in ``load_wide``."""
    load_wide(wh, "ticket_flights", tickets, batch_id, lambda rows: clustered_tickets(rows, wh.read("flights")), copy_raw)
    return wh.read("tickets_wide").select(*WIDE_TICKET_COLUMNS)


def load_passes(wh: Warehouse, passes: DataFrame, batch_id: str, copy_raw: bool = False) -> DataFrame:
    """Append a boarding batch to the raw layer and rebuild the wide pass table; ``copy_raw`` as in ``load_wide``."""
    load_wide(wh, "boarding_passes", passes, batch_id, lambda rows: clustered_passes(rows, wh.raw("ticket_flights"), wh.read("flights")), copy_raw)
    return wh.read("passes_wide").select(*WIDE_PASS_COLUMNS)


def load_wide(wh: Warehouse, name: str, batch: DataFrame, batch_id: str, widen: Callable[[DataFrame], DataFrame], copy_raw: bool) -> None:
    """Store a batch of facts in the raw layer and the wide table that ``widen`` makes of all raw rows.

    A wide table holds every distinct raw row.  With ``copy_raw``, the raw rows
    of a first batch are copied from it, so that nothing is made distinct
    twice; without, the two are stored apart and can be checked against each
    other.
    """
    table, columns = {"ticket_flights": ("tickets_wide", TICKET_COLUMNS), "boarding_passes": ("passes_wide", PASS_COLUMNS)}[name]
    if copy_raw and not wh.exists(f"raw/{name}"):
        write_wide(widen(batch), wh.path(table))
        append_batch(wh.read(table).select(*columns), wh.path(f"raw/{name}"), batch_id)
    else:
        wh.append_raw(name, batch, batch_id)
        write_wide(widen(wh.raw(name)), wh.path(table))


def write_mart(wh: Warehouse, mart: DataFrame, name: str = "mart") -> DataFrame:
    """Store the merged mart by departure month, rows of one flight number together.

    Range partitioning keeps each flight number contiguous while a number with
    very many rows is still split across files.
    """
    out = mart.withColumn("departure_month", (F.year("departure_date") * 100 + F.month("departure_date")).cast("int"))
    n = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    out = out.repartitionByRange(n, "departure_month", "flight_no", "departure_date").sortWithinPartitions(
        "departure_month", "flight_no", "departure_date"
    )
    out.write.mode("overwrite").partitionBy("departure_month").parquet(wh.path(name))
    return read_mart(wh, name)


def read_mart(wh: Warehouse, name: str = "mart") -> DataFrame:
    return wh.read(name).select(*FLIGHT_METRICS.fieldNames())


def build_mart(wh: Warehouse) -> DataFrame:
    """Rebuild the mart from the stored enriched and wide tables."""
    deltas = mart_plan.mart_deltas(wh.read("flights"), wh.read("tickets_wide"), wh.read("passes_wide"))
    return write_mart(wh, mart_plan.flight_metrics(deltas))


def build_rollup(wh: Warehouse, mart: DataFrame) -> DataFrame:
    """Store the daily aircraft rollup of ``mart``."""
    overwrite_snapshot(mart_plan.aircraft_daily_rollup(mart), wh.path("rollup"), sort_by=["departure_date"])
    return wh.read("rollup")


def load_statuses(wh: Warehouse, statuses: DataFrame, batch_id: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Append a status batch to the versioned log; rerunning the batch replaces it."""
    append_batch(ingest_statuses(statuses, as_of), wh.path("statuses"), batch_id)
    return stored_statuses(wh)


def stored_statuses(wh: Warehouse, log: DataFrame | None = None) -> DataFrame:
    """The columns of the status log, or of a part of it."""
    return (wh.read("statuses") if log is None else log).select(
        "flight_id",
        "flight_no",
        "scheduled_departure",
        "status",
        "actual_departure",
        "actual_arrival",
        "updated_at",
        F.col("departure_date").cast("date").alias("departure_date"),
    )


def ordered_load(sources: Sources, wh: Warehouse, as_of: dt.datetime | None = None) -> list[tuple[str, int, int, bool]]:
    """Load flights, then tickets, then passes, checking each stage before the next.

    After each stage the distinct raw rows must equal the rows of its wide
    table; otherwise the load stops and later stages are not started.
    """
    airports, aircrafts = load_dimensions(sources, wh)
    report = []
    stages = [
        ("flights", lambda: load_flights(wh, sources.flights, airports, aircrafts, batch_fingerprint(sources.flights), as_of), "flights"),
        ("tickets", lambda: load_tickets(wh, sources.ticket_flights, batch_fingerprint(sources.ticket_flights)), "ticket_flights"),
        ("passes", lambda: load_passes(wh, sources.boarding_passes, batch_fingerprint(sources.boarding_passes)), "boarding_passes"),
    ]
    for stage, run, raw_name in stages:
        wide = run()
        raw_rows, wide_rows = wh.raw_rows(raw_name), wide.count()
        report.append((stage, raw_rows, wide_rows, raw_rows == wide_rows))
        if raw_rows != wide_rows:
            raise LoadOrderError(f"stage {stage}: {raw_rows} raw rows but {wide_rows} wide rows")
    return report


def full_reload(sources: Sources, wh: Warehouse, as_of: dt.datetime | None = None) -> DataFrame:
    """Replace every table from the sources in dependency order and return the mart.

    The reload fills a new generation of the warehouse, so no table, delta,
    snapshot or stream checkpoint of an earlier load survives.  Its mart is also
    the first snapshot that later deliveries are compared with.
    """
    new = wh.new_generation()
    airports, aircrafts = load_dimensions(sources, new)
    new.append_raw("flights", sources.flights, "reload")
    write_flights(new, enrich_flights(new.raw("flights"), airports, aircrafts, as_of))
    load_tickets(new, sources.ticket_flights, "reload", copy_raw=True)
    load_passes(new, sources.boarding_passes, "reload", copy_raw=True)
    append_batch(ingest_statuses(sources.flight_statuses, as_of), new.path("statuses"), "reload")
    tables = {CAPACITY: new.read("flights"), REVENUE: new.read("tickets_wide"), TRAFFIC: new.read("passes_wide")}
    new.mart.replace(flight_parts(tables), with_rollup=True)
    mart = write_mart(new, new.mart.metrics())
    build_rollup(new, mart)
    wh.switch_to(new)
    return mart


def restate_airports(wh: Warehouse, airports: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Take a corrected airport snapshot and bring all stored history to it; return the restated mart.

    Every table is rebuilt from the warehouse's own raw rows, not from the
    sources, and all of them are published in one step.  Revenue and passengers
    stay; the old snapshot, applied again, brings the old distances back.
    """
    stored = {name: wh.raw(name) for name in ("flights", "ticket_flights", "boarding_passes")}
    statuses = stored_statuses(wh) if wh.exists("statuses") else wh.spark.createDataFrame([], FLIGHT_STATUSES)
    sources = Sources(wh.spark, "").replaced(
        airports=airports, aircrafts=wh.read("dims/aircrafts", AIRCRAFTS), flight_statuses=statuses.select(*FLIGHT_STATUSES.fieldNames()), **stored
    )
    return full_reload(sources, wh, as_of)


def compact_statuses(wh: Warehouse) -> DataFrame:
    """Write the status log's merged state (newest version per number and date) as a new snapshot.

    The batches it covers are noted in its folder; both are published in one step.
    """
    version = uuid.uuid4().hex[:12]
    folder = f"status_versions/{version}"
    overwrite_snapshot(wh.read("statuses").select(F.col("batch_id").cast("string")).distinct(), wh.path(f"{folder}/covered"))
    overwrite_snapshot(latest_flight_status(stored_statuses(wh)), wh.path(f"{folder}/statuses"))
    publish(wh.spark, wh.path("status_versions/published"), version)
    return wh.read(f"{folder}/statuses")


def merged_statuses(wh: Warehouse) -> DataFrame:
    """Newest status per number and date: the last snapshot, if there is one, and the log's batches since."""
    version = newest(wh.spark, wh.path("status_versions/published"))
    if version is None:
        return latest_flight_status(stored_statuses(wh))
    covered = wh.read(f"status_versions/{version}/covered")
    later = stored_statuses(wh, wh.read("statuses").withColumn("batch_id", F.col("batch_id").cast("string")).join(covered, "batch_id", "left_anti"))
    return latest_flight_status(wh.read(f"status_versions/{version}/statuses").unionByName(later))
