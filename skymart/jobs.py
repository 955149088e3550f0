"""Runnable jobs: each takes a Spark session and a landing folder of sources.

Every job reads the source tables of ``source_dir`` (see ``skymart.schemas``)
and returns its result as a DataFrame.  Jobs that store tables write them to a
fresh folder under the cluster's shared folder (``spark.checkpoint.dir``) and
return what they stored, read back.  Reports on the mart or on punctuality also
accept ``warehouse``, the folder of an existing warehouse, and then read its
tables instead of the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.plans import airframes, audit, journeys, loads, mart as mart_plan, profiles, quality, reports, trends
from skymart.plans.enrich import RAW_FLIGHT_COLUMNS, enrich_flights as enrich_plan
from skymart.plans.loads import Warehouse
from skymart.plans.pipeline import Pipeline
from skymart.plans.statuses import OPERATIONS_COLUMNS, latest_flight_status as latest_plan
from skymart.plans.stored_mart import CAPACITY
from skymart.session import new_workspace
from skymart.operators.joins import bounded_broadcast, growing
from skymart.sources.dimensions import aircraft_dimension as aircraft_plan, airport_dimension as airport_plan
from skymart.sources.sinks import overwrite_snapshot, write_colocated
from skymart.sources.tables import Sources, batch_fingerprint
from skymart.streaming.incremental import IncrementalPipeline, live_route_totals as route_totals
from skymart.streaming.notices import affected_passengers, first_notices, follow_notices
from skymart.streaming.stored import StoredTables


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, job))


def _pipeline(spark: SparkSession, source_dir: str, window: tuple[str, str] | None = None) -> Pipeline:
    return Pipeline(spark, source_dir, workspace=new_workspace(spark, "pipeline"), window=window)


def _tables(
    spark: SparkSession, source_dir: str, warehouse: str | None, window: tuple[str, str] | None = None
) -> Pipeline | StoredTables:
    """What a report reads: the tables of an existing warehouse if its folder is given, else a build from the sources."""
    return _pipeline(spark, source_dir, window) if warehouse is None else StoredTables(spark, warehouse, window)


# Dimensions ------------------------------------------------------------------


def aircraft_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and store the aircraft dimension snapshot."""
    wh = _warehouse(spark, "aircraft_dimension")
    return wh.store_dimension(aircraft_plan(Sources(spark, source_dir).aircrafts), "aircrafts").df


def airport_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and store the airport dimension snapshot."""
    wh = _warehouse(spark, "airport_dimension")
    return wh.store_dimension(airport_plan(Sources(spark, source_dir).airports), "airports").df


def refresh_airport_dimension(spark: SparkSession, source_dir: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Replace the airport snapshot by ``snapshot`` after flights were loaded with that of ``source_dir``.

    Returns each stored flight with the distance it was loaded with beside
    the distance the refreshed snapshot gives now; stored distances do not
    change, later loads use the new snapshot.  Without ``snapshot`` the landed
    table is read again.
    """
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "refresh_airport_dimension")
    airports, aircrafts = loads.load_dimensions(src, wh)
    stored = loads.load_flights(wh, src.flights, airports, aircrafts, batch_fingerprint(src.flights))
    refreshed = wh.store_dimension(airport_plan(src.airports if snapshot is None else snapshot), "airports")
    now = enrich_plan(stored.select(*RAW_FLIGHT_COLUMNS), refreshed, aircrafts).select(
        "flight_id", F.col("distance_km").alias("current_distance_km")
    )
    # Stored, as a filter on distances would otherwise be pushed into their long chain of terms and repeat it.
    overwrite_snapshot(stored.select("flight_id", "departure_airport", "arrival_airport", "distance_km").join(now, "flight_id", "left"), wh.path("refreshed"))
    return wh.read("refreshed")


# Loads -------------------------------------------------------------------------


def enrich_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the schedule into the raw layer and store the enriched flights."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "enrich_flights")
    airports, aircrafts = loads.load_dimensions(src, wh)
    return loads.load_flights(wh, src.flights, airports, aircrafts, batch_fingerprint(src.flights))


def ingest_flight_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the status feed to the versioned status store."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "ingest_flight_statuses")
    return loads.load_statuses(wh, src.flight_statuses, batch_fingerprint(src.flight_statuses))


def widen_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load flights and tickets and store the wide ticket table by month."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "widen_tickets")
    airports, aircrafts = loads.load_dimensions(src, wh)
    loads.load_flights(wh, src.flights, airports, aircrafts, batch_fingerprint(src.flights))
    return loads.load_tickets(wh, src.ticket_flights, batch_fingerprint(src.ticket_flights), copy_raw=True)


def widen_boarding_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load flights, tickets and passes and store the wide boarding table by month."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "widen_boarding_passes")
    airports, aircrafts = loads.load_dimensions(src, wh)
    loads.load_flights(wh, src.flights, airports, aircrafts, batch_fingerprint(src.flights))
    wh.append_raw("ticket_flights", src.ticket_flights, batch_fingerprint(src.ticket_flights))
    return loads.load_passes(wh, src.boarding_passes, batch_fingerprint(src.boarding_passes), copy_raw=True)


def build_flight_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the mart built from all sources."""
    wh = _warehouse(spark, "build_flight_metrics")
    return loads.write_mart(wh, _pipeline(spark, source_dir).mart)


def build_aircraft_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the mart and its daily aircraft rollup."""
    wh = _warehouse(spark, "build_aircraft_daily_rollup")
    mart = loads.write_mart(wh, _pipeline(spark, source_dir).mart)
    return loads.build_rollup(wh, mart)


def full_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table from the sources and return the mart."""
    wh = _warehouse(spark, "full_reload")
    return loads.full_reload(Sources(spark, source_dir), wh)


def ordered_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load flights, tickets and passes in order, checking each stage."""
    wh = _warehouse(spark, "ordered_load")
    report = loads.ordered_load(Sources(spark, source_dir), wh)
    return spark.createDataFrame(report, "stage string, raw_rows bigint, wide_rows bigint, ok boolean")


def sample_flight_load(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """Trial load of the ``n`` flights with the smallest ids into the raw and enriched tables."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "sample_flight_load")
    airports, aircrafts = loads.load_dimensions(src, wh)
    sample = src.flights.distinct().orderBy("flight_id").limit(n)
    stored = loads.load_flights(wh, sample, airports, aircrafts, "sample")
    return stored.select(
        "flight_id", "flight_no", "departure_airport", "arrival_airport", "aircraft_code", "departure_date", "distance_km", "ask"
    )


def colocated_ticket_layout(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """Store raw tickets and passes bucketed by flight and sum them per flight without a shuffle.

    Both tables are bucketed on flight_id with the same bucket count and
    sorted by (flight_id, ticket_no), so the ticket-to-pass join and the
    per-flight sums read matching buckets side by side.
    """
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "colocated_ticket_layout")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = wh.root.rsplit("-", 1)[-1]
    tickets_t, passes_t = f"ticket_flights_{tag}", f"boarding_passes_{tag}"
    write_colocated(src.ticket_flights.distinct(), tickets_t, wh.path("colocated/ticket_flights"), ["flight_id"], n, ["flight_id", "ticket_no"])
    write_colocated(src.boarding_passes.distinct(), passes_t, wh.path("colocated/boarding_passes"), ["flight_id"], n, ["flight_id", "ticket_no"])
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous = spark.conf.get(key)
    # Let the (flight_id, ticket_no) join reuse the flight_id buckets.  The
    # setting is restored once the result is stored, so other jobs of the
    # session keep co-partitioning on all join keys.
    spark.conf.set(key, "false")
    try:
        per_flight = boarded_per_flight(spark.table(tickets_t), spark.table(passes_t))
        per_flight.write.mode("overwrite").parquet(wh.path("per_flight"))
    finally:
        spark.conf.set(key, previous)
    return wh.read("per_flight")


def boarded_per_flight(tickets: DataFrame, passes: DataFrame) -> DataFrame:
    """Segments sold, segments boarded and revenue per flight; free of shuffles over co-located tables."""
    boarded = passes.select("flight_id", "ticket_no", F.lit(1).alias("__boarded")).dropDuplicates(["flight_id", "ticket_no"])
    sold = tickets.groupBy("flight_id", "ticket_no").agg(F.sum("amount").alias("amount"))
    return sold.join(growing(boarded), ["flight_id", "ticket_no"], "left").groupBy("flight_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("segments"),
        F.count("__boarded").cast("bigint").alias("boarded_segments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


# Feeds and mart --------------------------------------------------------------


def capacity_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plan.capacity_feed(_pipeline(spark, source_dir).enriched)


def revenue_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plan.revenue_feed(_pipeline(spark, source_dir).scheduled_tickets)


def boarding_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plan.boarding_feed(_pipeline(spark, source_dir).wide_passes)


def aircraft_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per date and aircraft, read from the stored rollup."""
    return reports.aircraft_daily_revenue(build_aircraft_daily_rollup(spark, source_dir))


def rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stored rollup with the stored mart summed the same way."""
    wh = _warehouse(spark, "rollup_reconciliation")
    mart = loads.write_mart(wh, _pipeline(spark, source_dir).mart)
    return quality.rollup_reconciliation(loads.build_rollup(wh, mart), mart)


def wide_ticket_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stored wide ticket table with the raw tickets per month."""
    src = Sources(spark, source_dir)
    wide = widen_tickets(spark, source_dir)
    return quality.wide_ticket_reconciliation(src.ticket_flights, src.flights, wide)


# Statuses ----------------------------------------------------------------------


def latest_flight_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_plan(Sources(spark, source_dir).flight_statuses)


def flight_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pipeline(spark, source_dir).operations.select(*OPERATIONS_COLUMNS)


def compact_flight_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the status feed to the log and rewrite the log as its merged state."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "compact_flight_statuses")
    loads.load_statuses(wh, src.flight_statuses, batch_fingerprint(src.flight_statuses))
    return loads.compact_statuses(wh).select(
        "flight_no", "departure_date", "flight_id", "status", "actual_departure", "updated_at"
    )


def status_version_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.status_version_ties(Sources(spark, source_dir).flight_statuses)


# Reports -------------------------------------------------------------------------


def route_performance(
    spark: SparkSession, source_dir: str, start: str = "2016-09-01", end: str = "2016-10-01", warehouse: str | None = None
) -> DataFrame:
    """The flagship route report for ``[start, end)``."""
    p = _tables(spark, source_dir, warehouse, (start, end))
    return reports.route_performance(p.mart, p.airports, start, end)


def route_punctuality(
    spark: SparkSession, source_dir: str, start: str = "2015-11-01", end: str = "2016-09-01", warehouse: str | None = None
) -> DataFrame:
    p = _tables(spark, source_dir, warehouse, (start, end))
    return reports.route_punctuality(p.operations, p.airports, start, end)


def route_punctuality_cancelled(
    spark: SparkSession, source_dir: str, start: str = "2015-11-01", end: str = "2016-09-01", warehouse: str | None = None
) -> DataFrame:
    p = _tables(spark, source_dir, warehouse, (start, end))
    return reports.route_punctuality(p.operations, p.airports, start, end, only_status="Cancelled")


def route_overview(
    spark: SparkSession, source_dir: str, start: str = "2016-09-01", end: str = "2016-10-01", warehouse: str | None = None
) -> DataFrame:
    p = _tables(spark, source_dir, warehouse, (start, end))
    return reports.route_overview(p.operations, p.mart, p.airports, start, end)


def monthly_route_performance(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.monthly_route_performance(_tables(spark, source_dir, warehouse).mart)


def monthly_route_punctuality(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.monthly_route_punctuality(_tables(spark, source_dir, warehouse).operations)


def delay_distribution(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Flights per route and month in delay bands, cancellations and no-departures."""
    return reports.delay_distribution(_tables(spark, source_dir, warehouse).operations)


def airport_punctuality(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.airport_punctuality(_tables(spark, source_dir, warehouse).operations)


def aircraft_type_punctuality(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.aircraft_type_punctuality(_tables(spark, source_dir, warehouse).operations)


def airport_kpis(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.kpis_by(_tables(spark, source_dir, warehouse).mart, "departure_airport")


def aircraft_type_kpis(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.kpis_by(_tables(spark, source_dir, warehouse).mart, "aircraft_code")


def flight_number_kpis(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.kpis_by(_tables(spark, source_dir, warehouse).mart, "flight_no")


def daily_network_kpis(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.daily_network_kpis(_tables(spark, source_dir, warehouse).mart)


def city_pair_kpis(
    spark: SparkSession, source_dir: str, start: str = "2016-09-01", end: str = "2016-10-01", warehouse: str | None = None
) -> DataFrame:
    p = _tables(spark, source_dir, warehouse, (start, end))
    return reports.city_pair_kpis(p.mart, p.airports, start, end)


def fare_class_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fare_class_revenue(_pipeline(spark, source_dir).scheduled_tickets)


def flight_metrics_by_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir)
    return reports.flight_metrics_by_flight(p.sources.flights, p.mart)


def route_no_shows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return profiles.route_no_shows(s.ticket_flights, s.boarding_passes, s.flights)


def overboarded_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir)
    return profiles.overboarded_flights(p.sources.flights, p.sources.boarding_passes, p.aircrafts)


def route_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir)
    return profiles.route_distances(p.sources.flights, p.airports)


def departure_airport_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.departure_airport_count(Sources(spark, source_dir).flights)


def query_log_search(
    spark: SparkSession, source_dir: str, user: str = "etl_loader", pattern: str = "%boarding_passes%", n: int = 100
) -> DataFrame:
    return audit.query_log_search(Sources(spark, source_dir).query_log, user, pattern, n)


def route_load_factor_trend(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load factor, yield and health class per route and month against the month before."""
    return trends.route_load_factor_trend(_tables(spark, source_dir, warehouse).mart)


def fleet_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled block hours and seat-kilometres per aircraft type and day."""
    return trends.fleet_utilisation(_pipeline(spark, source_dir).enriched)


def one_stop_connections(spark: SparkSession, source_dir: str, least_minutes: int = 45, most_minutes: int = 240) -> DataFrame:
    """Markets that the schedule serves with one stop, beside their direct flights."""
    return journeys.one_stop_connections(Sources(spark, source_dir).flights, least_minutes, most_minutes)


def disruption_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status feed and report, per disrupted flight, how early passengers could be told and how many they are."""
    wh, s = _warehouse(spark, "disruption_notices"), Sources(spark, source_dir)
    follow_notices(spark, source_dir, wh)
    return affected_passengers(first_notices(wh), s.flights, s.ticket_flights)


def statement_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each shape of audited statement runs, fails and is slow."""
    return audit.statement_performance(Sources(spark, source_dir).query_log)


def revenue_change_bridge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """What moved each airport's revenue from month to month: capacity, load or price."""
    return trends.revenue_change_bridge(_tables(spark, source_dir, warehouse).mart)


def airframe_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours, revenue per hour and positioning moves of each aircraft per month."""
    p = _pipeline(spark, source_dir)
    return airframes.airframe_utilisation(p.operations, p.sources.airframe_assignments, p.sources.ticket_flights)


def knock_on_delays(spark: SparkSession, source_dir: str, turnaround: int = airframes.TURNAROUND_MINUTES) -> DataFrame:
    """Late flights that made later flights of the same aircraft late, and what that cost."""
    p = _pipeline(spark, source_dir)
    return airframes.knock_on_delays(p.operations, p.sources.airframe_assignments, turnaround)


def delay_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes of late departures by reported cause, month and airport."""
    p = _pipeline(spark, source_dir)
    return airframes.delay_causes(p.operations, p.sources.delay_reasons)


def punctuality_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's punctuality as published at its end and as known now."""
    s = Sources(spark, source_dir)
    return trends.punctuality_restatement(s.flights, s.flight_statuses)


def cancelled_flight_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity and revenue of cancelled flights per route and month."""
    p = _pipeline(spark, source_dir)
    return trends.cancelled_flight_impact(p.enriched, p.sources.flight_statuses, p.sources.ticket_flights)


def journey_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys and revenue between true origins and destinations."""
    s = Sources(spark, source_dir)
    return journeys.journey_revenue(s.ticket_flights, s.flights)


# Data quality ------------------------------------------------------------------


def _checked(wh: Warehouse, name: str, flagged: DataFrame, checks) -> DataFrame:
    """Store the distinct rows with their copies and check inputs once, then quarantine the failing ones.

    Counts, quarantine and the load of passing rows all read the stored table,
    so the feed is deduplicated (one shuffle) only once.
    """
    flagged.write.mode("overwrite").parquet(wh.path(f"checked/{name}"))
    stored = wh.read(f"checked/{name}")
    bad, _ok = quality.quarantine_split(stored, checks)
    bad.write.mode("overwrite").parquet(wh.path(f"quarantine/{name}"))
    return stored


def validate_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count failing schedule rows per check, quarantine them and load only passing rows."""
    p = _pipeline(spark, source_dir)
    wh = _warehouse(spark, "validate_flights")
    flagged, checks = quality.flight_checks_frame(p.sources.flights, p.airports, p.aircrafts)
    stored = _checked(wh, "flights", flagged, checks)
    _bad, ok = quality.quarantine_split(stored, checks)
    ok = ok.select(*RAW_FLIGHT_COLUMNS)
    if ok.limit(1).count() == 0:
        raise loads.LoadOrderError("no schedule row passed validation")
    wh.append_raw("flights", ok, batch_fingerprint(p.sources.flights))
    return quality.check_counts(stored, checks)


def validate_flight_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    wh = _warehouse(spark, "validate_flight_statuses")
    flagged, checks = quality.status_checks_frame(s.flight_statuses, s.flights)
    return quality.check_counts(_checked(wh, "flight_statuses", flagged, checks), checks)


def validate_ticket_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    wh = _warehouse(spark, "validate_ticket_flights")
    flagged, checks = quality.ticket_checks_frame(s.ticket_flights, s.flights)
    return quality.check_counts(_checked(wh, "ticket_flights", flagged, checks), checks)


def validate_boarding_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    wh = _warehouse(spark, "validate_boarding_passes")
    flagged, checks = quality.pass_checks_frame(s.boarding_passes, s.ticket_flights)
    return quality.check_counts(_checked(wh, "boarding_passes", flagged, checks), checks)


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.duplicate_delivery_report(s.flights, s.flight_statuses, s.ticket_flights, s.boarding_passes)


def tickets_without_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.tickets_without_flight(s.ticket_flights, s.flights)


def passes_without_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.passes_without_ticket(s.boarding_passes, s.ticket_flights)


def flights_with_unknown_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _pipeline(spark, source_dir)
    return quality.flights_with_unknown_codes(p.sources.flights, p.airports, p.aircrafts)


# Incremental --------------------------------------------------------------------


def _incremental(spark: SparkSession, source_dir: str, job: str) -> IncrementalPipeline:
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, job)
    loads.load_dimensions(src, wh)
    return IncrementalPipeline(spark, source_dir, wh)


def stream_enrich_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    inc = _incremental(spark, source_dir, "stream_enrich_flights")
    return inc.enrich_flights().select(
        "flight_id", "flight_no", "departure_airport", "arrival_airport", "aircraft_code", "departure_date", "distance_km", "ask"
    )


def stream_widen_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    inc = _incremental(spark, source_dir, "stream_widen_tickets")
    inc.enrich_flights()
    return inc.widen_tickets().select(
        "ticket_no", "flight_id", "flight_no", "amount", "departure_date", "departure_airport", "arrival_airport",
        "aircraft_code", "distance_km",
    )


def stream_widen_boarding_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    inc = _incremental(spark, source_dir, "stream_widen_boarding_passes")
    inc.enrich_flights()
    inc.widen_tickets()
    return inc.widen_boarding_passes().select(
        "ticket_no", "flight_id", "boarding_no", "seat_no", "amount", "departure_date", "departure_airport",
        "arrival_airport", "distance_km",
    )


def stream_flight_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir, "stream_flight_metrics").flight_metrics()


def stream_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir, "stream_status_upsert").status_upsert()


def live_route_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_totals(_incremental(spark, source_dir, "live_route_totals").flight_metrics())


def compact_flight_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the mart's deltas, then rewrite them as one merged snapshot."""
    inc = _incremental(spark, source_dir, "compact_flight_metrics")
    inc.flight_metrics()
    return inc.wh.mart.compact()


def backfill_aircraft_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the rollup after the schedule is loaded, then keep it in step with ticket and pass deltas."""
    inc = _incremental(spark, source_dir, "backfill_aircraft_rollup")
    inc.enrich_flights(with_deltas=True)
    inc.backfill_rollup()
    inc.widen_tickets(with_deltas=True)
    inc.widen_boarding_passes(with_deltas=True)
    return inc.wh.mart.rollup()


FEEDS = ("flights", "ticket_flights", "boarding_passes")


def _departing_before(sources: Sources, day: str) -> DataFrame:
    """Ids of flights scheduled to depart before ``day``."""
    early = sources.flights.where(F.col("scheduled_departure") < F.lit(day).cast("timestamp_ntz"))
    return bounded_broadcast(early.select("flight_id").distinct(), bound_by=sources.flights)


def warehouse_lifecycle(spark: SparkSession, source_dir: str, cut: str = "2016-09-01") -> DataFrame:
    """Reload the history into a warehouse, add later deliveries, compact in between and report from its mart.

    Rows of flights departing before ``cut`` are the history; all others arrive
    as deliveries of flights, tickets and passes.  The report does not depend
    on where the cut lies.
    """
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "warehouse_lifecycle")
    early = _departing_before(src, cut)
    loads.full_reload(src.replaced(**{name: getattr(src, name).join(early, "flight_id", "left_semi") for name in FEEDS}), wh)
    inc = IncrementalPipeline(spark, source_dir, wh)
    for name in FEEDS:
        feed = getattr(src, name)
        inc.deliver(name, feed.join(early, "flight_id", "left_anti"), batch_fingerprint(feed))
        if name != FEEDS[-1]:
            wh.mart.compact()
    return reports.monthly_network(wh.mart.metrics())


def late_flight_corrections(spark: SparkSession, source_dir: str, since: str = "2016-09-01") -> DataFrame:
    """Load flights departing from ``since`` on after all facts and return what their arrival corrects in the mart."""
    src = Sources(spark, source_dir)
    wh = _warehouse(spark, "late_flight_corrections")
    early = _departing_before(src, since)
    loads.full_reload(src.replaced(flights=src.flights.join(early, "flight_id", "left_semi")), wh)
    IncrementalPipeline(spark, source_dir, wh).deliver("flights", src.flights.join(early, "flight_id", "left_anti"), batch_fingerprint(src.flights))
    return mart_plan.flight_metrics(wh.mart.deltas().where(F.col("origin") != CAPACITY)).drop("ask")
