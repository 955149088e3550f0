"""Incremental jobs must agree with the batch jobs for any batch split and after replays."""

import os

import pytest
from pyspark.sql import functions as F

from compare import mismatches
from skymart.plans.loads import Warehouse
from skymart.sources.tables import Sources

FEEDS = ["flights", "ticket_flights", "boarding_passes", "flight_statuses"]


def land(spark, source_dir, target, parts, files=None):
    """Copy the feeds of ``source_dir`` into ``target`` as ``parts`` files each.

    ``files`` maps a feed to how many of its files have arrived so far (all by default).
    """
    src = Sources(spark, source_dir)
    for name in ["airports", "aircrafts"]:
        getattr(src, name).write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))
    for name in FEEDS:
        df = getattr(src, name).withColumn("__part", (F.xxhash64(*getattr(src, name).columns) % parts + parts) % parts)
        for i in range(parts if files is None else files.get(name, parts)):
            out = os.path.join(target, f"{name}.parquet", f"part-{i:03d}.parquet")
            if os.path.exists(out):
                continue
            df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(out + ".dir")
            produced = [f for f in os.listdir(out + ".dir") if f.endswith(".parquet")]
            os.rename(os.path.join(out + ".dir", produced[0]), out)
    return target


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def landed(spark, sf001, scratch):
    return land(spark, sf001, os.path.join(scratch, "landing"), parts=3)


def _deliver(spark, source, folder, keep):
    """A landing folder with the rows of the three feeds whose flight passes ``keep``, and the dimensions."""
    from skymart.sources.tables import Sources

    src = Sources(spark, source)
    for name in ("flights", "ticket_flights", "boarding_passes"):
        getattr(src, name).where(keep).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name in ("airports", "aircrafts", "flight_statuses"):
        getattr(src, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_replayed_batch_replaces_all_months(spark, scratch):
    from skymart.sources.sinks import append_batch

    rows_of = lambda month: spark.createDataFrame([(1, month)], "ticket_no int, departure_month int")
    append_batch(rows_of(197001), f"{scratch}/t", 0, partition_by=["departure_month"])
    append_batch(rows_of(201605), f"{scratch}/t", 0, partition_by=["departure_month"])
    assert [r.departure_month for r in spark.read.parquet(f"{scratch}/t").collect()] == [201605]


FEED_NAMES = ("flights", "ticket_flights", "boarding_passes")


def totals(mart):
    """Sums of the measures, and the revenue left on the placeholder date."""
    placeholder = F.sum(F.when(F.col("departure_date") < "1971-01-01", F.col("revenue")))
    return [float(x or 0) for x in mart.agg(*[F.sum(c) for c in ("ask", "revenue", "boarded_count", "rpk")], placeholder).first()]


def test_lifecycle_report_does_not_depend_on_the_cut(spark, sf001):
    from skymart import jobs

    early, late = (rows(jobs.warehouse_lifecycle(spark, sf001, cut)) for cut in ("2016-02-10", "2030-01-01"))
    assert early and not mismatches(early, late, ordered=False)
