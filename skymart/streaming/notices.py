"""Follows the status feed for delays and cancellations, and keeps when passengers could first be told."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.time import epoch_micros
from skymart.operators.joins import growing
from skymart.plans.loads import Warehouse
from skymart.sources.sinks import append_batch
from skymart.streaming.incremental import feed_stream, run_to_end

NOTICES = "flight_id bigint, kind string, first_notice timestamp_ntz"
MICROS_PER_HOUR = 3_600_000_000


def follow_notices(spark: SparkSession, source_dir: str, wh: Warehouse, max_files_per_trigger: int | None = None) -> None:
    """Store the notices of every status batch that has arrived since the last call.

    A batch brings one row per flight and kind, under its own id: a batch that
    is run again after a stop replaces what it stored.
    """
    kind = F.lower(F.trim("status"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        notices = batch.withColumn("kind", kind).where(F.col("kind").isin("delayed", "cancelled"))
        append_batch(notices.groupBy("flight_id", "kind").agg(F.min("updated_at").alias("first_notice")), wh.path("notices"), batch_id)

    run_to_end(feed_stream(spark, source_dir, "flight_statuses", max_files_per_trigger), keep, wh.path("_checkpoints/notices"))


def first_notices(wh: Warehouse) -> DataFrame:
    """The first notice per flight and kind in all batches so far; readable at any time."""
    stored = wh.read("notices", NOTICES) if wh.exists("notices") else wh.spark.createDataFrame([], NOTICES)
    return stored.groupBy("flight_id", "kind").agg(F.min("first_notice").alias("first_notice"))


def affected_passengers(notices: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Notices of scheduled flights with the hours left until departure and the number of tickets sold.

    Only tickets of disrupted flights are counted.  A flight that was delivered
    with several departure times counts with the first.
    """
    schedule = flights.groupBy("flight_id").agg(F.min("scheduled_departure").alias("scheduled_departure"))
    disrupted = tickets.join(growing(notices.select("flight_id").distinct()), "flight_id", "left_semi")
    sold = disrupted.select("flight_id", "ticket_no").distinct().groupBy("flight_id").agg(F.count("ticket_no").alias("tickets"))
    hours = (epoch_micros("scheduled_departure") - epoch_micros("first_notice")) / MICROS_PER_HOUR
    return notices.join(growing(schedule), "flight_id").join(growing(sold), "flight_id", "left").select(
        "flight_id", "kind", "first_notice", hours.alias("notice_hours"), F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets")
    )
