"""The stored mart: a merged snapshot and what later deliveries change in it.

The mart is stored per flight.  A delivery names the flights that it touches;
what the warehouse now knows of these flights is compared with what the mart
holds for them, and the difference is stored as the delivery's deltas.  So it
does not matter whether a delivery is new, sent again under another name,
replayed, corrected, or came before the flight it belongs to: afterwards the
mart agrees with the stored tables.

Deltas lie in the folder of the snapshot they add to.  A compaction writes a
new snapshot of both and publishes it; its own deltas start out empty, and a
replayed delivery writes there what it changes against the snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from skymart.operators.aggregates import additive_sums, nonzero_measures
from skymart.plans import mart as mart_plan
from skymart.schemas import FLIGHT_METRICS, MART_KEY, MART_MEASURES, ROLLUP_KEY
from skymart.sources.published import exists, newest, publish
from skymart.sources.sinks import append_batch, overwrite_snapshot

# What a part of the mart comes from: scheduled flights, tickets or boarding passes.
CAPACITY, REVENUE, TRAFFIC = "capacity", "revenue", "traffic"
PART_KEY = ["flight_id", "origin", *MART_KEY]
PARTS = StructType().add("flight_id", LongType()).add("origin", StringType())
for _field in FLIGHT_METRICS:
    PARTS.add(_field)
ROLLUP = StructType([f for f in FLIGHT_METRICS if f.name in ROLLUP_KEY + MART_MEASURES])
DELTAS = StructType([*PARTS]).add("feed", StringType()).add("batch_id", StringType())


# The mart's deltas by what they come from.
FEEDS = {CAPACITY: mart_plan.capacity_deltas, REVENUE: mart_plan.ticket_deltas, TRAFFIC: mart_plan.pass_deltas}


def flight_parts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The mart's measures per flight, origin and mart key, from enriched flights, wide tickets or wide passes by origin."""
    deltas = [FEEDS[origin](table, ("flight_id",)).withColumn("origin", F.lit(origin)) for origin, table in tables.items()]
    return reduce(DataFrame.unionByName, deltas).groupBy(*PART_KEY).agg(*additive_sums()).where(nonzero_measures())


def _change(name: str) -> Column:
    """Wanted minus stored; sums of fractions that differ by rounding only are equal."""
    wanted, stored = F.col(f"wanted_{name}"), F.col(f"stored_{name}")
    if name in ("ask", "rpk"):
        close = F.abs(wanted - stored) <= 1e-9 * F.greatest(F.abs(wanted), F.abs(stored))
        return F.when(close, F.lit(0.0)).otherwise(wanted - stored).alias(name)
    return (wanted - stored).cast(FLIGHT_METRICS[name].dataType).alias(name)


class StoredMart:
    """The mart under ``root``, a folder of its own."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root

    def _path(self, name: str) -> str:
        return f"{self.root}/{newest(self.spark, f'{self.root}/published') or 'first'}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self._path(name)
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def exists(self) -> bool:
        return exists(self.spark, self.root)

    def deltas(self) -> DataFrame:
        """Changes since the last snapshot, with the feed and batch of the delivery that brought them."""
        return self._read("deltas", DELTAS)

    def parts(self) -> DataFrame:
        """Snapshot and later deltas per flight, not summed; snapshot rows have no feed."""
        old = self._read("parts", PARTS).withColumns({"feed": F.lit(None).cast("string"), "batch_id": F.lit(None).cast("string")})
        return old.unionByName(self.deltas())

    def metrics(self) -> DataFrame:
        """The mart as reports read it: one row per mart key."""
        columns = FLIGHT_METRICS.fieldNames()
        return mart_plan.flight_metrics(self._read("metrics", FLIGHT_METRICS).unionByName(self.deltas().select(*columns)))

    def rollup(self) -> DataFrame:
        """The daily aircraft rollup: that of the snapshot and the parts that later deliveries added."""
        later = self._read("rollup_deltas", StructType([*ROLLUP]).add("feed", StringType()).add("batch_id", StringType()))
        return mart_plan.aircraft_daily_rollup(self._read("rollup", ROLLUP).unionByName(later.drop("feed", "batch_id")))

    def bring_to(self, tables: Mapping[str, DataFrame], touched: Callable[[DataFrame], DataFrame], feed: str, batch_id: str) -> None:
        """Store as deltas of one delivery what makes the mart agree with ``tables`` for the touched flights.

        ``tables`` has all rows of these flights by origin; parts of other
        origins stay.  Handed in again, a delivery replaces its own deltas.
        """
        own = F.coalesce((F.col("feed") == feed) & (F.col("batch_id") == batch_id), F.lit(False))
        among = F.col("origin").isin(*tables)
        stored = touched(self.parts().where(~own & among)).drop("feed", "batch_id")
        sides = flight_parts(tables).withColumn("side", F.lit("wanted")).unionByName(stored.withColumn("side", F.lit("stored")))
        sums = [
            F.coalesce(F.sum(F.when(F.col("side") == side, F.col(m))), F.lit(0)).alias(f"{side}_{m}") for side in ("wanted", "stored") for m in MART_MEASURES
        ]
        changes = sides.groupBy(*PART_KEY).agg(*sums).select(*PART_KEY, *map(_change, MART_MEASURES)).where(nonzero_measures())
        append_batch(changes, self._path(f"deltas/feed={feed}"), batch_id)
        if exists(self.spark, self._path("rollup")):
            changes = self.deltas().where((F.col("feed") == feed) & (F.col("batch_id") == batch_id))
            append_batch(mart_plan.aircraft_daily_rollup(changes), self._path(f"rollup_deltas/feed={feed}"), batch_id)

    def replace(self, parts: DataFrame, with_rollup: bool) -> None:
        """Publish ``parts`` as a new snapshot, with its merged mart and, if wanted, its rollup."""
        version = uuid.uuid4().hex[:12]
        folder = f"{self.root}/{version}"
        merged = parts.groupBy(*PART_KEY).agg(*additive_sums()).where(nonzero_measures())
        # Sorted by flight, so that a delivery's flights are found without reading all others.
        overwrite_snapshot(merged, f"{folder}/parts", sort_by=["flight_id"])
        merged = self.spark.read.schema(PARTS).parquet(f"{folder}/parts")
        overwrite_snapshot(mart_plan.flight_metrics(merged), f"{folder}/metrics", sort_by=MART_KEY)
        if with_rollup:
            metrics = self.spark.read.schema(FLIGHT_METRICS).parquet(f"{folder}/metrics")
            overwrite_snapshot(mart_plan.aircraft_daily_rollup(metrics), f"{folder}/rollup", sort_by=["departure_date"])
        publish(self.spark, f"{self.root}/published", version)

    def compact(self, with_rollup: bool = False) -> DataFrame:
        """Merge the snapshot and the deltas since into a new snapshot; no report changes.

        Once there is a rollup, every later snapshot has one too.
        """
        self.replace(self.parts().drop("feed", "batch_id"), with_rollup or exists(self.spark, self._path("rollup")))
        return self._read("metrics", FLIGHT_METRICS)
