"""Stored tables: reloads, ordered loads, compaction and replay-safe appends."""

import os

import pytest
from pyspark.sql import functions as F

from compare import mismatches
from skymart import jobs
from skymart.plans import loads
from skymart.plans.loads import LoadOrderError, Warehouse
from skymart.plans.pipeline import Pipeline
from skymart.plans.statuses import latest_flight_status
from skymart.sources.tables import Sources


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_full_reload_is_idempotent(spark, sf001, scratch):
    src = Sources(spark, sf001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    loads.load_dimensions(src, wh)
    loads.load_flights(wh, src.flights.limit(10), wh.dimension("airports"), wh.dimension("aircrafts"), "partial")
    first = rows(loads.full_reload(src, wh))
    second = rows(loads.full_reload(src, wh))
    expected = rows(Pipeline(spark, sf001).mart)
    assert not mismatches(first, expected, ordered=False)
    assert not mismatches(second, expected, ordered=False)
    assert wh.read("flights").count() == src.flights.distinct().count()
    rollup = wh.read("rollup")
    assert rollup.agg(F.sum("boarded_count")).first()[0] == wh.read("mart").agg(F.sum("boarded_count")).first()[0]


def test_ordered_load_reports_each_stage(spark, sf001, scratch):
    report = loads.ordered_load(Sources(spark, sf001), Warehouse(spark, os.path.join(scratch, "wh")))
    assert [r[0] for r in report] == ["flights", "tickets", "passes"]
    assert all(r[3] for r in report)


def test_ordered_load_stops_on_a_mismatch(spark, sf001, scratch, monkeypatch):
    real = loads.load_tickets

    def lossy(wh, tickets, batch_id):
        return real(wh, tickets, batch_id).limit(1)

    monkeypatch.setattr(loads, "load_tickets", lossy)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(LoadOrderError):
        loads.ordered_load(Sources(spark, sf001), wh)
    assert not wh.exists("passes_wide")


def test_status_load_replay_adds_nothing(spark, sf001, scratch):
    src = Sources(spark, sf001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    once = loads.load_statuses(wh, src.flight_statuses, "b1").count()
    twice = loads.load_statuses(wh, src.flight_statuses, "b1").count()
    assert once == twice == src.flight_statuses.count()


def test_compacting_statuses_twice_or_after_more_batches(spark, sf001, scratch):
    src = Sources(spark, sf001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    statuses = src.flight_statuses
    early = statuses.where(F.col("updated_at") < F.lit("2016-03-01").cast("timestamp_ntz"))
    late = statuses.subtract(early)
    loads.load_statuses(wh, early, "b1")
    loads.compact_statuses(wh)
    loads.load_statuses(wh, late, "b2")
    again = rows(loads.compact_statuses(wh))
    assert not mismatches(again, rows(latest_flight_status(statuses)), ordered=False)
    assert not mismatches(rows(loads.merged_statuses(wh)), again, ordered=False)


def test_colocated_layout_joins_without_shuffle(spark, sf001):
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    out = jobs.colocated_ticket_layout(spark, sf001)
    assert out.count() > 0
    assert spark.conf.get(key) == before  # the session setting is restored
    tables = [t.name for t in spark.catalog.listTables() if t.name.startswith(("ticket_flights_", "boarding_passes_"))]
    tickets_t = sorted(t for t in tables if t.startswith("ticket_flights_"))[-1]
    passes_t = tickets_t.replace("ticket_flights_", "boarding_passes_")
    spark.conf.set(key, "false")
    try:
        plan = jobs.boarded_per_flight(spark.table(tickets_t), spark.table(passes_t))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "Exchange" not in plan and "SortMergeJoin" in plan and "Bucketed: true" in plan


def test_sample_load_keeps_twenty_smallest_ids(spark, sf001):
    out = jobs.sample_flight_load(spark, sf001)
    ids = sorted(r.flight_id for r in out.collect())
    expected = sorted(r.flight_id for r in Sources(spark, sf001).flights.select("flight_id").distinct().orderBy("flight_id").limit(20).collect())
    assert ids == expected


def test_a_reload_that_stops_leaves_the_old_tables(spark, sf001, scratch, monkeypatch):
    src, wh = Sources(spark, sf001), Warehouse(spark, os.path.join(scratch, "wh"))
    first = rows(loads.full_reload(src.replaced(flights=src.flights.where("flight_id % 2 = 0")), wh))

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("build_rollup", "publish"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(loads, step, stop)
            loads.full_reload(src, wh)
        assert not mismatches(rows(loads.read_mart(Warehouse(spark, wh.root))), first, ordered=False)
    loads.full_reload(src, wh)
    assert not mismatches(rows(loads.read_mart(Warehouse(spark, wh.root))), rows(Pipeline(spark, sf001).mart), ordered=False)


def test_restated_airports_can_be_taken_back(spark, sf001, scratch):
    src, wh = Sources(spark, sf001), Warehouse(spark, os.path.join(scratch, "wh"))
    first = rows(loads.full_reload(src, wh))
    moved = rows(loads.restate_airports(wh, src.airports.withColumn("latitude", (F.col("latitude") / 2).cast("float"))))
    assert mismatches(moved, first, ordered=False)
    assert not mismatches(rows(loads.restate_airports(wh, src.airports)), first, ordered=False)
    assert wh.read("statuses").count() == src.flight_statuses.count()


def test_reading_compacted_statuses_adds_only_later_batches(spark, sf001, scratch):
    src = Sources(spark, sf001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    early = src.flight_statuses.where(F.col("updated_at") < F.lit("2016-03-01").cast("timestamp_ntz"))
    loads.load_statuses(wh, early, "b1")
    loads.compact_statuses(wh)
    loads.load_statuses(wh, src.flight_statuses.subtract(early), "b2")
    merged = rows(loads.merged_statuses(wh))
    assert not mismatches(merged, rows(latest_flight_status(src.flight_statuses)), ordered=False)


def test_reports_on_a_stored_mart_prune_months(spark, sf001, scratch):
    from skymart.plans import reports

    p = Pipeline(spark, sf001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    loads.write_mart(wh, p.mart)
    stored = wh.read("mart")
    report = reports.route_performance(stored, p.airports)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departure_month" in plan
    mart_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "departure_month" in line][0]
    assert "PushedFilters: [IsNotNull(departure_date), GreaterThanOrEqual(departure_date" in mart_scan
    read_schema = mart_scan.split("ReadSchema: ")[1]
    assert "aircraft_code" not in read_schema and "flight_no" not in read_schema
    assert not mismatches(rows(report), rows(reports.route_performance(p.mart, p.airports)), ordered=True)


def test_rows_of_one_flight_stay_adjacent_in_stored_files(spark, sf01, scratch):
    src, wh = Sources(spark, sf01), Warehouse(spark, os.path.join(scratch, "wh"))
    loads.full_reload(src, wh)
    for name, key in (("tickets_wide", "flight_id"), ("mart", "flight_no")):
        files = [os.path.join(d, f) for d, _, fs in os.walk(wh.path(name)) for f in fs if f.endswith(".parquet")]
        for f in files:
            keys = [r[0] for r in spark.read.parquet(f).select(key).coalesce(1).collect()]
            changes = 1 + sum(a != b for a, b in zip(keys, keys[1:]))
            assert changes == len(set(keys)), f


def test_a_new_delivery_under_an_old_name_is_kept(spark, sf001, scratch):
    from skymart.sources.tables import batch_fingerprint

    wh, landing = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "landing")
    all_rows = Sources(spark, sf001).flight_statuses
    parts = [all_rows.where(F.col("flight_id") % 2 == k) for k in (0, 1)]
    for part in parts:
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/flight_statuses.parquet")
        delivery = Sources(spark, landing).flight_statuses
        loads.load_statuses(wh, delivery, batch_fingerprint(delivery))
        loads.load_statuses(wh, delivery, batch_fingerprint(delivery))
    assert wh.read("statuses").count() == all_rows.count()
