"""Report windows reach the scans; joins, reconciliations and dimensions behave beyond their usual case."""

import os

from pyspark.sql import functions as F

from compare import mismatches
from skymart.plans import loads, quality, reports
from skymart.plans.enrich import RAW_FLIGHT_COLUMNS, enrich_flights
from skymart.plans.mart import aircraft_daily_rollup
from skymart.plans.pipeline import Pipeline
from skymart.sources.dimensions import airport_dimension
from skymart.sources.tables import Sources

WINDOW = ("2016-05-01", "2016-07-01")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_windowed_pipeline_gives_the_same_months(spark, sf001):
    whole, part = Pipeline(spark, sf001), Pipeline(spark, sf001, window=WINDOW)
    assert not mismatches(rows(part.mart), rows(reports.within(whole.mart, *WINDOW)), ordered=False)
    plan = part.wide_tickets._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")  # facts are restricted below their deduplication


def test_window_over_the_placeholder_date_keeps_orphans(spark, sf001):
    whole, part = Pipeline(spark, sf001), Pipeline(spark, sf001, window=("1969-01-01", "2017-01-01"))
    assert not mismatches(rows(part.mart), rows(whole.mart), ordered=False)


def test_mart_is_the_same_without_broadcasts(spark, sf001):
    shuffled = Pipeline(spark, sf001, broadcast_limit=0)
    assert not mismatches(rows(shuffled.mart), rows(Pipeline(spark, sf001).mart), ordered=False)


def test_moved_airport_changes_later_loads_only(spark, sf001, scratch):
    src, wh = Sources(spark, sf001), loads.Warehouse(spark, os.path.join(scratch, "wh"))
    airports, aircrafts = loads.load_dimensions(src, wh)
    stored = loads.load_flights(wh, src.flights, airports, aircrafts, "first")
    hub = stored.groupBy("departure_airport").count().orderBy(F.desc("count")).first()[0]
    before = dict(rows(stored.select("flight_id", "distance_km")))
    moved = src.airports.withColumn("latitude", F.when(F.col("airport_code") == hub, F.lit(-80.0)).otherwise(F.col("latitude")).cast("float"))
    refreshed = wh.store_dimension(airport_dimension(moved), "airports")
    assert dict(rows(wh.read("flights").select("flight_id", "distance_km"))) == before
    later = enrich_flights(stored.select(*RAW_FLIGHT_COLUMNS), refreshed, aircrafts).where(F.col("departure_airport") == hub)
    assert all(abs(km - before[i]) > 1 for i, km in rows(later.select("flight_id", "distance_km")))


def test_damaged_rollup_is_reported(spark, sf001):
    mart = Pipeline(spark, sf001).mart
    rollup = aircraft_daily_rollup(mart)
    sound = rows(quality.rollup_reconciliation(rollup, mart))
    hit = F.col("aircraft_code") == rollup.agg(F.max("aircraft_code")).first()[0]
    damaged = rollup.withColumn("revenue", F.when(hit, F.col("revenue") + 1).otherwise(F.col("revenue")).cast("decimal(18,2)"))
    assert mismatches(rows(quality.rollup_reconciliation(damaged, mart)), sound, ordered=False)


def test_a_window_reaches_the_status_log_before_versions_merge(spark, sf001):
    from skymart.plans.pipeline import Pipeline

    windowed = Pipeline(spark, sf001, window=("2016-02-01", "2016-03-01")).operations
    plan = windowed._jdf.queryExecution().optimizedPlan().toString()
    merge, semi = plan.index("max(struct(updated_at"), plan.index("LeftSemi")
    assert merge < semi  # the join feeds the aggregation
    whole = Pipeline(spark, sf001).operations.where("departure_date >= '2016-02-01' AND departure_date < '2016-03-01'")
    assert sorted(map(str, windowed.collect())) == sorted(map(str, whole.collect()))
