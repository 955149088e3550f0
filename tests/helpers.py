"""Small builders of hand-made source folders for edge-case tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from skymart.schemas import SOURCE_SCHEMAS


def write_sources(spark, folder: str, **tables) -> str:
    """Write the given rows as Parquet source tables; tables not given are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# Made-up airports on a line of longitude, an aircraft type and its capacity.
AIRPORTS = [
    ("AAA", "Alpha", "Acity", 10.0, 50.0, "UTC"),
    ("BBB", "Beta", "Bcity", 11.0, 50.0, "UTC"),
    ("CCC", "Gamma", "Bcity", 12.0, 50.0, "UTC"),
]
AIRCRAFTS = [("X1", "Test jet", 3000, 4), ("X2", "Test prop", 1000, 2)]
