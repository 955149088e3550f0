"""Hot keys and huge groups of copies must not change results.

The rows are invented: one flight holds a third of all ticket rows and one
boarding pass is delivered as many times as all other passes together.
"""

from compare import duckdb_rows, mismatches
from helpers import AIRCRAFTS, AIRPORTS, money, ts, write_sources
from skymart import jobs
from skymart.sql import oracle_queries


def skewed_sources(spark, folder):
    flights = [(i, f"HK{i:04d}", ts(f"2016-09-{1 + i % 28:02d} 08:00:00"), ts(f"2016-09-{1 + i % 28:02d} 09:00:00"),
                "AAA" if i % 2 else "BBB", "CCC", "X1" if i % 3 else "X2") for i in range(1, 41)]
    others = [(10_000 + i, 1 + i % 40, f"HK{1 + i % 40:04d}", "Economy", money(100 + i % 7)) for i in range(1200)]
    hot = [(20_000 + i, 7, "HK0007", "Business" if i % 5 else "Economy", money(900 + i % 3)) for i in range(600)]
    passes = [(10_000 + i, 1 + i % 40, f"HK{1 + i % 40:04d}", 1 + i // 40, f"{i % 30}A") for i in range(0, 1200, 2)]
    copies = [(20_001, 7, "HK0007", 1, "1A")] * len(passes)
    return write_sources(
        spark, folder, airports=AIRPORTS, aircrafts=AIRCRAFTS, flights=flights,
        ticket_flights=others + hot, boarding_passes=passes + copies,
    )


def test_mart_with_a_hot_flight_and_a_hot_copy_group(spark, scratch):
    folder = skewed_sources(spark, scratch)
    for name in ("build_flight_metrics", "route_performance", "validate_boarding_passes"):
        sql = oracle_queries()[name]
        _cols, expected = duckdb_rows(folder, sql)
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        assert not mismatches(got, expected, ordered=name == "route_performance"), name
