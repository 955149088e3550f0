"""Join helpers: size-checked broadcasts, lookups with defaults, ``any`` joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor.  A flight row or a
# dimension row is well under 200 bytes, so this caps a broadcast near 200 MB.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows that one task sorts or aggregates where a table is dealt out on purpose.
TASK_ROWS = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Into how many parts to deal ``tables``, so that a task's memory does not grow with them."""
    return 1 + sum(table.count() for table in tables) // TASK_ROWS


def rows_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    A plain count: every task sends one number, and a scan of stored files
    answers from their footers.
    """
    return df.count() <= limit


def bounded_broadcast(
    df: DataFrame,
    limit: int = BROADCAST_ROW_LIMIT,
    rows: int | None = None,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be small.

    ``rows`` may be passed when the count is already known (a dimension
    checked at load).  ``bound_by`` is an input with at least as many rows as
    ``df`` (the raw rows behind an aggregate): counting it needs no shuffle and
    settles the question when it is small.  Otherwise ``df`` itself is counted.
    Beyond the limit the
    plain DataFrame is returned and the join falls back to a shuffled
    sort-merge join, which adaptive execution splits if a key is skewed.
    """
    if rows is not None:
        small = rows <= limit
    else:
        small = (bound_by is not None and rows_at_most(bound_by, limit)) or rows_at_most(df, limit)
    return F.broadcast(df) if small else df


def growing(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the data as never to be broadcast.

    Size estimates of compressed files can understate a table by an order of
    magnitude; the merge hint keeps such a join a shuffled sort-merge join,
    which adaptive execution can still split when a key is skewed.
    """
    return df.hint("merge")


def lookup(
    df: DataFrame,
    side: DataFrame,
    on: str | Sequence[str],
    hit_col: str,
) -> DataFrame:
    """Left join ``side`` (already unique on ``on``) and add a boolean ``hit_col``.

    ``hit_col`` tells matched rows from missed ones, so callers can replace the
    missed columns by stand-in defaults without confusing them with real nulls.
    """
    return df.join(side.withColumn(hit_col, F.lit(True)), on, "left").withColumn(
        hit_col, F.coalesce(F.col(hit_col), F.lit(False))
    )


def when_hit(hit: Column, value: Column, default: Column) -> Column:
    """``value`` for matched rows, ``default`` for rows the lookup missed."""
    return F.when(hit, value).otherwise(default)


def any_per_key(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per ``keys`` carrying one of the key's ``attrs`` combinations.

    The pick is the greatest combination, which makes the otherwise arbitrary
    choice reproducible.  Runs as an aggregation with a map-side step.
    """
    packed = F.max(F.struct(*[F.col(a) for a in attrs])).alias("__any")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__any.{a}").alias(a) for a in attrs])


def fill_missed(df: DataFrame, hit_col: str, defaults: Mapping[str, Column]) -> DataFrame:
    """Replace columns of rows whose lookup missed by their defaults, then drop the flag."""
    hit = F.col(hit_col)
    return df.withColumns({c: when_hit(hit, F.col(c), d) for c, d in defaults.items()}).drop(hit_col)
