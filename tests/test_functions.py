import math

import pytest
from pyspark.sql import functions as F

from skymart.functions.geo import WGS84_A, WGS84_B, WGS84_F, with_geodesic_km
from skymart.functions.labels import classify_performance
from skymart.functions.numeric import round_half_even, safe_ratio
from skymart.functions.time import minutes_between


def vincenty_converged_km(lon1, lat1, lon2, lat2):
    """Vincenty's inverse formula iterated to convergence, in plain Python."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = math.atan2(math.sin(math.radians(lon2 - lon1)), math.cos(math.radians(lon2 - lon1)))
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(200):
        ss = math.hypot(cu2 * math.sin(lam), cu1 * su2 - su1 * cu2 * math.cos(lam))
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * math.cos(lam)
        sig = math.atan2(ss, cs)
        sa = cu1 * cu2 * math.sin(lam) / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-14:
            break
    usq = c2a * (a * a - b * b) / (b * b)
    aa = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    bb = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = bb * ss * (c2sm + bb / 4 * (cs * (-1 + 2 * c2sm * c2sm) - bb / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * aa * (sig - ds) / 1000.0


PAIRS = [
    (0.0, 0.0, 1.0, 0.0),
    (0.0, 0.0, 0.0, 1.0),
    (179.0, 60.0, -179.0, 60.0),
    (37.6, 55.7, 30.3, 59.9),
    (0.0, 0.0, 175.0, 56.0),
    (146.6, 42.2, 175.5, 55.9),
    (20.0, 40.0, 20.0, 40.0),
    (-10.0, -30.0, 100.0, 70.0),
]


def test_geodesic_matches_converged_vincenty(spark):
    df = spark.createDataFrame(PAIRS, "lon1 double, lat1 double, lon2 double, lat2 double")
    got = [r.distance_km for r in with_geodesic_km(df, "lon1", "lat1", "lon2", "lat2").collect()]
    for pair, km in zip(PAIRS, got):
        assert km == pytest.approx(vincenty_converged_km(*pair), rel=1e-12, abs=1e-9)


def test_geodesic_known_values_and_symmetry(spark):
    df = spark.createDataFrame(PAIRS, "lon1 double, lat1 double, lon2 double, lat2 double")
    fwd = with_geodesic_km(df, "lon1", "lat1", "lon2", "lat2").collect()
    back = with_geodesic_km(df, "lon2", "lat2", "lon1", "lat1").collect()
    assert fwd[0].distance_km == pytest.approx(111.319, abs=1e-3)
    assert fwd[1].distance_km == pytest.approx(110.574, abs=1e-3)
    assert fwd[2].distance_km == pytest.approx(111.6, abs=0.5)  # across the 180th meridian, the short way
    assert fwd[6].distance_km == 0.0
    for a, b in zip(fwd, back):
        assert a.distance_km == pytest.approx(b.distance_km, rel=1e-12)


def test_safe_ratio_and_rounding(spark):
    rows = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 1.0), (0.65625, 1.0), (1.0, 3.0)]
    df = spark.createDataFrame(rows, "n double, d double").select(
        safe_ratio("n", "d").alias("r"), round_half_even(safe_ratio("n", "d"), 4).alias("r4")
    )
    got = df.collect()
    assert got[0].r == math.inf and got[1].r == -math.inf
    assert got[2].r is None and got[3].r is None
    assert got[4].r4 == 0.6562  # a tie rounds to even
    assert got[5].r4 == 0.3333
    assert got[0].r4 == math.inf


def test_minutes_between_counts_minute_boundaries(spark):
    rows = [("2016-09-01 10:00:50", "2016-09-01 10:16:10"), ("2016-09-01 10:00:00", "2016-09-01 09:55:00"), ("2016-09-01 10:00:00", None)]
    df = spark.createDataFrame(rows, "a string, b string").select(
        minutes_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m")
    )
    assert [r.m for r in df.collect()] == [16, -5, None]


@pytest.mark.parametrize(
    "yield_, load, eps, label",
    [
        (5.0, 0.6999995, 1e-6, "Pricing Issue"),
        (5.0, 0.6999995, 0.0, "Poor"),
        (math.inf, 0.0, 1e-6, "Demand Issue"),
        (5.0, 0.5, 1e-6, "Poor"),
        (5.0, 0.8, 1e-6, "Pricing Issue"),
        (12.0, 0.5, 1e-6, "Demand Issue"),
        (11.0, 0.7, 1e-6, "Healthy"),
        (10.99875, 0.8, 1e-6, "Pricing Issue"),
        (None, None, 1e-6, "Poor"),
    ],
)
def test_classify_performance(spark, yield_, load, eps, label):
    df = spark.createDataFrame([(yield_, load)], "y double, l double")
    assert df.select(classify_performance("y", "l", eps=eps).alias("p")).first().p == label


def test_minutes_between_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2016-03-13 01:50:10", "2016-03-13 03:10:50")], "a string, b string")
        got = df.select(minutes_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m"))
        assert got.first().m == 80
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
