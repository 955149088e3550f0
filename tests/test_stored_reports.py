"""Reports over an existing warehouse equal those built from the sources."""

from compare import mismatches
from skymart import jobs
from skymart.plans import loads
from skymart.sources.tables import Sources

YEAR = {"start": "2015-10-01", "end": "2016-12-01"}
REPORTS = [(jobs.route_performance, YEAR), (jobs.route_overview, YEAR), (jobs.route_punctuality, YEAR), (jobs.airport_kpis, {})]


def same(spark, source, root):
    for report, window in REPORTS:
        want = [tuple(r) for r in report(spark, source, **window).collect()]
        got = [tuple(r) for r in report(spark, "", warehouse=root, **window).collect()]  # no source folder to fall back on
        assert want and not mismatches(got, want, ordered=False), report.__name__


def test_reports_read_a_built_mart_without_deltas_or_statuses(spark, sf001, scratch):
    src, wh = Sources(spark, sf001), loads.Warehouse(spark, f"{scratch}/wh")
    airports, aircrafts = loads.load_dimensions(src, wh)
    loads.load_flights(wh, src.flights, airports, aircrafts, "first")
    loads.load_tickets(wh, src.ticket_flights, "first")
    loads.load_passes(wh, src.boarding_passes, "first")
    loads.build_mart(wh)
    got, want = ([tuple(r) for r in df.collect()] for df in (jobs.daily_network_kpis(spark, "", warehouse=wh.root), jobs.daily_network_kpis(spark, sf001)))
    assert want and not mismatches(got, want, ordered=False)
    assert jobs.airport_punctuality(spark, "", warehouse=wh.root).count() == jobs.airport_punctuality(spark, sf001).count()
