"""Hand-made cases for the enrichment, wide tables, mart and reports.

All rows here are invented for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from helpers import AIRCRAFTS, AIRPORTS, money, ts, write_sources
from skymart.plans import reports
from skymart.plans.pipeline import Pipeline
from skymart.plans.statuses import latest_flight_status


def flight(fid, no, dep_ts, dep="AAA", arr="BBB", ac="X1", minutes=60):
    d = ts(dep_ts)
    from datetime import timedelta

    return (fid, no, d, d + timedelta(minutes=minutes), dep, arr, ac)


@pytest.fixture()
def small_sources(spark, scratch):
    flights = [
        flight(1, "ZZ0001", "2016-09-10 08:00:00"),
        flight(1, "ZZ0001", "2016-09-10 08:00:00"),  # re-delivered copy
        flight(2, "ZZ0002", "2016-09-11 08:00:00", ac="Q9"),  # unknown aircraft, nobody aboard
        flight(3, "ZZ0003", "2016-09-12 08:00:00", dep="AAA", arr="CCC"),
    ]
    tickets = [
        (100, 1, "ZZ0001", "Economy", money(1000)),
        (100, 1, "ZZ0001", "Economy", money(1000)),  # exact repeat
        (101, 1, "ZZ0001", "Business", money(3000)),
        (101, 1, "ZZ0001", "Business", money(3100)),  # fare correction: both rows stay
        (102, 99, "ZZ0099", "Economy", money(500)),  # flight unknown
        (103, 3, None, "Economy", None),  # null number and amount
    ]
    passes = [
        (100, 1, "ZZ0001", 1, "1A"),
        (100, 1, "ZZ0001", 1, "1A"),  # re-scan
        (101, 1, "ZZ0001", None, "2A"),  # no boarding number
        (555, 3, "ZZ0003", 1, "3C"),  # no ticket
    ]
    return write_sources(
        spark, scratch, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights, ticket_flights=tickets, boarding_passes=passes
    )


def test_enrichment_and_wide_tables(spark, small_sources):
    p = Pipeline(spark, small_sources)
    enriched = {r.flight_id: r for r in p.enriched.collect()}
    assert sorted(enriched) == [1, 2, 3]
    assert enriched[2].ask == 0.0 and enriched[2].distance_km > 0
    assert enriched[1].ask == pytest.approx(4 * enriched[1].distance_km)

    wide = p.wide_tickets.collect()
    assert len(wide) == 5
    orphan = [r for r in wide if r.flight_id == 99][0]
    assert str(orphan.departure_date) == "1970-01-01" and orphan.departure_airport == "" and orphan.distance_km == 0.0
    assert orphan.departure_month == 197001

    passes = {(r.ticket_no, r.boarding_no): r for r in p.wide_passes.collect()}
    assert len(passes) == 3
    lost = passes[(555, 1)]
    assert lost.amount == money(0) and lost.fare_conditions == "" and str(lost.departure_date) == "1970-01-01"
    assert lost.distance_km == 0.0
    assert passes[(100, 1)].departure_airport == "AAA"


def test_mart_adds_feeds_and_drops_zero_keys(spark, small_sources):
    p = Pipeline(spark, small_sources)
    mart = {(str(r.departure_date), r.departure_airport, r.aircraft_code, r.flight_no): r for r in p.mart.collect()}
    key1 = ("2016-09-10", "AAA", "X1", "ZZ0001")
    assert mart[key1].revenue == money(1000 + 3000 + 3100)
    assert mart[key1].boarded_count == 1
    d1 = [r for r in p.enriched.collect() if r.flight_id == 1][0].distance_km
    assert mart[key1].rpk == pytest.approx(2 * d1)
    assert ("1970-01-01", "", "", "ZZ0099") in mart
    lost = mart[("1970-01-01", "", "", "ZZ0003")]  # the ticketless pass lands on the placeholder date
    assert lost.boarded_count == 1 and lost.rpk == 0.0
    assert not any(k[3] == "ZZ0002" for k in mart)  # capacity 0 and nobody aboard: all measures zero


def test_route_performance_window_and_labels(spark, scratch):
    flights = [
        flight(1, "ZZ0001", "2016-08-31 23:59:59"),
        flight(2, "ZZ0002", "2016-09-01 00:00:00"),
        flight(3, "ZZ0003", "2016-10-01 00:00:00"),
    ]
    tickets = [(200 + i, i, f"ZZ000{i}", "Economy", money(100000)) for i in (1, 2, 3)]
    folder = write_sources(spark, scratch, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights, ticket_flights=tickets)
    p = Pipeline(spark, folder)
    out = reports.route_performance(p.mart, p.airports).collect()
    assert len(out) == 1
    r = out[0]
    assert r.route == "AAA - BBB" and r.dep_city == "Acity" and r.arr_city == "Bcity"
    assert r.total_revenue == money(100000)
    assert r["yield"] == math.inf
    assert r.performance == "Demand Issue"  # revenue but nobody boarded


def punctuality_sources(spark, folder):
    flights = [
        flight(1, "PP0001", "2016-08-01 10:00:00"),
        flight(2, "PP0002", "2016-08-02 10:00:00"),
        flight(3, "PP0003", "2016-08-03 10:00:00"),
        flight(4, "PP0004", "2016-08-04 10:00:50"),
        flight(5, "PP0005", "2016-08-05 10:00:00"),
        flight(6, "PP0006", "2016-08-06 10:00:00"),
    ]

    def st(fid, status, dep=None, upd="2016-08-10 00:00:00"):
        f = flights[fid - 1]
        return (fid, f[1], f[2], status, ts(dep) if dep else None, None, ts(upd))

    statuses = [
        st(1, "Arrived", "2016-08-01 09:55:00"),
        st(2, "Arrived", "2016-08-02 10:00:00"),
        st(3, "Arrived", "2016-08-03 10:15:00"),
        st(4, "Arrived", "2016-08-04 10:16:10"),
        st(5, "Cancelled"),
        st(1, "Scheduled", None, "2016-07-01 00:00:00"),  # an older version delivered later
    ]
    return write_sources(spark, folder, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights, flight_statuses=statuses)


def test_route_punctuality_counts(spark, scratch):
    p = Pipeline(spark, punctuality_sources(spark, scratch))
    r = reports.route_punctuality(p.operations, p.airports).collect()
    assert len(r) == 1
    assert r[0].total_flights == 6 and r[0].otp == 0.5 and r[0].avg_delay == 15.5 and r[0].cancelled_flights == 1
    c = reports.route_punctuality(p.operations, p.airports, only_status="Cancelled").collect()
    assert len(c) == 1 and c[0].total_flights == 1 and c[0].otp == 0.0 and c[0].avg_delay is None


def test_status_versions_newest_then_tie_rule(spark):
    rows = [
        (7, "TT0007", ts("2016-09-01 10:00:00"), "Delayed", None, None, ts("2016-09-01 09:00:00")),
        (7, "TT0007", ts("2016-09-01 10:00:00"), "Arrived", ts("2016-09-01 10:20:00"), None, ts("2016-09-01 12:00:00")),
        (7, "TT0007", ts("2016-09-01 10:00:00"), "Departed", ts("2016-09-01 10:20:00"), None, ts("2016-09-01 12:00:00")),
        (7, "TT0007", ts("2016-09-01 10:00:00"), "Scheduled", None, None, ts("2016-08-31 09:00:00")),
        (8, "TT0007", ts("2016-09-20 10:00:00"), "Scheduled", None, None, ts("2016-09-01 09:00:00")),  # rescheduled
    ]
    from skymart.schemas import FLIGHT_STATUSES

    df = spark.createDataFrame(rows, FLIGHT_STATUSES)
    latest = {(r.flight_no, str(r.departure_date)): r for r in latest_flight_status(df).collect()}
    assert latest[("TT0007", "2016-09-01")].status == "Departed"  # tie on updated_at: greatest status text
    assert ("TT0007", "2016-09-20") in latest


def test_route_overview_aggregates_before_joining(spark, scratch):
    flights = [
        flight(1, "SH0100", "2016-09-05 08:00:00"),
        flight(2, "SH0100", "2016-09-05 12:00:00"),  # same number, date and route
    ]
    statuses = [
        (1, "SH0100", ts("2016-09-05 08:00:00"), "Arrived", ts("2016-09-05 08:05:00"), None, ts("2016-09-06 00:00:00")),
        (2, "SH0100", ts("2016-09-05 12:00:00"), "Cancelled", None, None, ts("2016-09-06 00:00:00")),
    ]
    tickets = [(300, 1, "SH0100", "Economy", money(10000)), (301, 2, "SH0100", "Economy", money(10000))]
    passes = [(300, 1, "SH0100", 1, "1A")]
    folder = write_sources(
        spark, scratch, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights, flight_statuses=statuses,
        ticket_flights=tickets, boarding_passes=passes,
    )
    p = Pipeline(spark, folder)
    r = reports.route_overview(p.operations, p.mart, p.airports).collect()
    assert len(r) == 1
    assert r[0].total_flights == 2 and r[0].otp == 0.5 and r[0].cancelled_flights == 1
    assert r[0].total_revenue == money(20000) and r[0].total_passengers == 1


def test_conflicting_dimension_rows_fail(spark, scratch):
    airports = AIRPORTS + [("AAA", "Alpha bis", "Acity", 10.5, 50.0, "UTC")]
    folder = write_sources(spark, scratch, airports=airports, aircrafts=AIRCRAFTS)
    p = Pipeline(spark, folder)
    with pytest.raises(Exception, match="conflicting"):
        p.airports.df.collect()


def test_identical_dimension_repeats_collapse(spark, scratch):
    folder = write_sources(spark, scratch, airports=AIRPORTS + AIRPORTS[:1], aircrafts=AIRCRAFTS)
    p = Pipeline(spark, folder)
    assert p.airports.df.count() == 3


def test_no_python_udf_and_dimensions_broadcast(spark, small_sources):
    p = Pipeline(spark, small_sources)
    plan = reports.route_performance(p.mart, p.airports)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    wide = p.wide_passes._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in wide  # passes meet ticket segments in a shuffled join, never a broadcast


def test_delay_distribution_bands_add_up(spark, scratch):
    p = Pipeline(spark, punctuality_sources(spark, scratch))
    r = reports.delay_distribution(p.operations).collect()
    assert len(r) == 1
    row = r[0]
    assert (row.early, row.on_time, row.late_15_60, row.late_over_60, row.cancelled, row.no_departure) == (1, 2, 1, 0, 1, 1)
    assert row.total_flights == 6
