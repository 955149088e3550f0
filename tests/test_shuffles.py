"""Each feed is dealt out once, whatever its size; the rows are made up for the tests."""

from helpers import AIRCRAFTS, AIRPORTS, money, ts, write_sources
from skymart import jobs
from skymart.operators import joins
from skymart.plans import loads, quality, wide
from skymart.plans.enrich import enrich_flights
from skymart.plans.loads import Warehouse, load_dimensions
from skymart.sources.dimensions import aircraft_dimension, airport_dimension
from skymart.sources.tables import Sources


def sources(spark, folder):
    flights = [(i, f"HK{i}", ts("2016-09-01 08:00:00"), ts("2016-09-01 09:00:00"), "AAA", "BBB", "X1") for i in (1, 2)]
    tickets = [(10, 1, "HK1", "Economy", money(5)), (10, 1, "HK1", "Economy", money(7)), (11, 2, "HK2", None, None), (12, 9, "HK9", "Business", money(3)),
               (None, 1, "HK1", "Economy", money(4)), (13, None, "HK1", "Economy", money(6)), (14, 2, "HK2", "Economy", money(8))]
    passes = [(10, 1, "HK1", 1, "1A"), (10, 1, "HK1", 2, "1B"), (11, 2, "HK2", None, None), (12, 9, "HK9", 1, "1C"), (None, 1, "HK1", 3, "1D"),
              (13, None, "HK1", 4, "1E"), (15, 2, "HK2", 5, "1F")]
    write_sources(spark, folder, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights, ticket_flights=tickets * 2, boarding_passes=passes * 2)
    return Sources(spark, folder)


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_stored_wide_tables_deal_each_feed_out_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 5)
    s = sources(spark, scratch)
    enrich_flights(s.flights, airport_dimension(s.airports), aircraft_dimension(s.aircrafts)).write.parquet(f"{scratch}/enriched")
    flights = spark.read.parquet(f"{scratch}/enriched")
    for stored, plain in ((wide.clustered_tickets(s.ticket_flights, flights), wide.widen_tickets(s.ticket_flights, flights)),
                          (wide.clustered_passes(s.boarding_passes, s.ticket_flights, flights), wide.widen_boarding_passes(s.boarding_passes, s.ticket_flights, flights))):
        assert shuffles(stored) == 1
        assert stored.schema.names == plain.schema.names and stored.count() == 7
        assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))


def test_loaded_passes_are_dealt_out_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 5)
    s, found, store = sources(spark, scratch), {}, loads.append_batch

    def stored(df, path, *args, **kwargs):
        found[path.split("/first/")[-1]] = shuffles(df)
        store(df, path, *args, **kwargs)

    monkeypatch.setattr(loads, "append_batch", stored)
    monkeypatch.setattr(loads, "write_wide", lambda df, path: (found.update({path.split("/first/")[-1]: shuffles(df)}), df.write.parquet(path)))
    wide_passes = jobs.widen_boarding_passes(spark, scratch)
    assert (found["passes_wide"], found["raw/boarding_passes"]) == (1, 0)
    want = sorted(map(str, s.boarding_passes.distinct().collect()))
    assert sorted(map(str, wide_passes.select(*s.boarding_passes.columns).collect())) == want


def test_repeats_are_counted_with_one_shuffle(spark, scratch, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 5)
    report = quality.delivery_repeats(sources(spark, scratch).ticket_flights, "ticket_flights", ["flight_id", "ticket_no"])
    assert shuffles(report) == 1
    assert [tuple(r) for r in report.collect()] == [("ticket_flights", 14, 7, 7, 1)]
