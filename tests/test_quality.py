"""Quarantine of failing rows; the rows are invented for the tests."""

import pytest

from helpers import AIRCRAFTS, AIRPORTS, ts, write_sources
from skymart import jobs
from skymart.plans import quality
from skymart.plans.pipeline import Pipeline


def test_failing_rows_carry_their_check_names(spark, scratch):
    good = (1, "QQ0001", ts("2016-09-01 08:00:00"), ts("2016-09-01 09:00:00"), "AAA", "BBB", "X1")
    flights = [
        good,
        good,  # a repeat
        (2, "QQ0002", ts("2016-09-02 08:00:00"), ts("2016-09-02 07:00:00"), "aaa", "BBB", None),
    ]
    folder = write_sources(spark, scratch, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights)
    p = Pipeline(spark, folder)
    flagged, checks = quality.flight_checks_frame(p.sources.flights, p.airports, p.aircrafts)
    bad, ok = quality.quarantine_split(flagged, checks)
    names = {r.flight_id: set(r.failed_checks) for r in bad.collect()}
    assert names[2] == {"unknown_airport", "unknown_aircraft", "arrival_not_after_departure"}
    assert names[1] == {"repeated_row"}
    assert [r.flight_id for r in ok.collect()] == [1]
    counts = {r.check: r.bad_rows for r in quality.check_counts(flagged, checks).collect()}
    assert counts == {"null_key": 0, "unknown_airport": 1, "unknown_aircraft": 1, "arrival_not_after_departure": 1, "repeated_row": 1}


def test_validation_fails_when_no_row_passes(spark, scratch):
    flights = [(3, "QQ0003", ts("2016-09-03 08:00:00"), ts("2016-09-03 09:00:00"), "ZZZ", "BBB", "X1")]
    folder = write_sources(spark, scratch, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights)
    with pytest.raises(Exception, match="no schedule row passed"):
        jobs.validate_flights(spark, folder)


def test_rows_conflict_only_within_a_complete_key(spark):
    rows = [(1, 7, "a"), (1, 7, "b"), (1, 8, "a"), (None, 7, "a"), (None, 7, "b")]
    flagged = quality.with_conflicts(spark.createDataFrame(rows, "flight_id int, ticket_no int, seat string"), ["flight_id", "ticket_no"])
    assert {(r.flight_id, r.ticket_no, r.seat) for r in flagged.where("__conflict").collect()} == {(1, 7, "a"), (1, 7, "b")}
    assert flagged.count() == len(rows)


def test_validation_reads_and_deduplicates_a_feed_once(spark, sf001):
    from skymart.sources.tables import Sources

    src = Sources(spark, sf001)
    flagged, _checks = quality.ticket_checks_frame(src.ticket_flights, src.flights)
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "amount" in line for line in plan.splitlines()) == 1
