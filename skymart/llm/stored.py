"""Helpers shared by the text operations: row keys, stored intermediate tables, size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.operators.joins import BROADCAST_ROW_LIMIT
from skymart.session import new_workspace


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor re-reads the files instead of repeating
    the work before them.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key for rows that may share a ``doc_id``, or have none: rows with equal keys have equal id and text."""
    return F.xxhash64(F.col(doc_id), F.col(text), F.length(text))


def broadcast_if_small(side: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side``, marked for broadcast only if its counted ``rows`` are few; else the join shuffles."""
    return F.broadcast(side) if rows <= limit else side.hint("merge")
