"""The two dimensions: aircraft types and airports.

A dimension is a small keyed snapshot.  Loading one proves that every code has
a single row (identical repeats collapse, conflicting rows fail the load) and
measures its size, so that joins broadcast it only when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast


@dataclass
class Dimension:
    """A loaded dimension snapshot with a proven bound on its row count."""

    df: DataFrame
    key: str
    rows: int

    def small(self, limit: int = BROADCAST_ROW_LIMIT) -> bool:
        """Whether the snapshot is small enough to ship to every executor."""
        return self.rows <= limit

    def side(self, df: DataFrame | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """``df`` (a projection of the snapshot, by default all of it) as a lookup's build side."""
        return bounded_broadcast(self.df if df is None else df, limit, rows=self.rows)


def load_dimension(raw: DataFrame, key: str) -> Dimension:
    """Collapse identical repeats and fail if a code still has two rows.

    The size bound is the number of raw rows (one scan, no shuffle).  The conflict check travels with the snapshot: a
    code with two different rows raises an error as soon as the snapshot is
    computed, whether it is stored or shipped to a join, so no separate job
    is needed.  Codes are kept exactly as given: lookups match by exact text.
    """
    rows = raw.count()
    cols = raw.columns
    per_code = F.count(F.lit(1)).over(Window.partitionBy(key))
    conflict = F.raise_error(F.concat(F.lit(f"{key} with conflicting rows: "), F.coalesce(F.col(key), F.lit("null"))))
    checked = (
        raw.distinct()
        .withColumn("__rows_per_code", per_code)
        .where(F.when(F.col("__rows_per_code") > 1, conflict).otherwise(F.lit(True)))
        .select(*cols)
    )
    return Dimension(checked, key, rows)


def aircraft_dimension(aircrafts: DataFrame) -> Dimension:
    """Aircraft code -> model, range (km) and capacity (seats)."""
    return load_dimension(aircrafts.select("aircraft_code", "model", "range", "capacity"), "aircraft_code")


def airport_dimension(airports: DataFrame) -> Dimension:
    """Airport code -> name, city, coordinates (degrees) and time zone."""
    cols = ["airport_code", "airport_name", "city", "longitude", "latitude", "timezone"]
    return load_dimension(airports.select(*cols), "airport_code")
