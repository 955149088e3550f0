"""Deduplication and replacing-merge reads.

Both run as aggregations with a partial (map-side) step, so groups of copies
and hot keys are collapsed inside each map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls compare equal)."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest by ``order`` (nulls lowest).

    The remaining columns break any further tie, so the result is
    deterministic.  Implemented as ``max(struct(...))`` per key: a sort-based
    aggregate with a partial step, so a key with millions of versions costs one
    row per map task in the shuffle rather than one task holding them all.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__latest")
    merged = df.groupBy(*keys).agg(packed)
    return merged.select(*[F.col(k) for k in keys], *[F.col(f"__latest.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )
