"""Reading the source feeds and stored tables with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Location of a source table: one Parquet file or folder per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a source feed with its declared schema (never inferred)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def batch_fingerprint(df: DataFrame) -> str:
    """A stable id for the delivery behind ``df``, used as the id of a load batch.

    It is made of the files' paths, sizes and times of change.  Loading the same
    files again yields the same id, so the load replaces its earlier output; a
    new delivery under an old file name is a new batch.
    """
    file = F.col("_metadata")
    seen = df.select(file["file_path"].alias("path"), file["file_size"].alias("size"), file["file_modification_time"].alias("time")).distinct()
    rows = sorted(f"{r['path']} {r['size']} {r['time']}" for r in seen.collect())
    return "d" + hashlib.sha1("\n".join(rows).encode()).hexdigest()[:16]


class Sources:
    """The source feeds of one landing folder, each read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Sources:
        """The same sources with the given feeds in place of the landed ones, such as one part of a delivery."""
        other = Sources(self.spark, self.source_dir)
        other._cache = {**self._cache, **tables}
        return other
