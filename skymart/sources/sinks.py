"""Writing pipeline tables: snapshots, replay-safe appends, monthly and co-located layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``.

    ``sort_by`` orders rows inside each file so that Parquet row-group
    statistics let range filters on those columns skip data.
    """
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: str | int,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append ``df`` to the table at ``path`` as batch ``batch_id``.

    Each batch lives in its own ``batch_id=`` folder, which is replaced as a
    whole when the same batch is written again: a replay leaves nothing of its
    first run behind, not even in months that it no longer writes.
    """
    out = df.drop("batch_id")
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def replace_batches(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Replace all batches of the table at ``path`` by ``df`` as the one batch ``batch_id``."""
    empty = df.limit(0).withColumn("batch_id", F.lit(batch_id))
    empty.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    append_batch(df, path, batch_id, partition_by, sort_by)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; ``schema`` pins the types when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_colocated(
    df: DataFrame,
    table: str,
    path: str,
    key: Sequence[str],
    buckets: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Store ``df`` bucketed by ``key`` so rows with one key share a bucket file.

    Tables written this way with the same key and bucket count join and
    aggregate on that key without a shuffle.  Rows are dealt to their buckets
    before the write, so each bucket is one file however many tasks there are.
    """
    writer = df.repartition(buckets, *key).write.mode("overwrite").option("path", path).bucketBy(buckets, *key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
