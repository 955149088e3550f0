"""Search of a statement audit log, and the performance of what was run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The log's event type of a statement that finished.
FINISHED = "QueryFinish"


def query_log_search(
    log: DataFrame,
    user: str = "etl_loader",
    pattern: str = "%boarding_passes%",
    n: int = 100,
) -> DataFrame:
    """One user's finished top-level statements whose text matches a LIKE pattern.

    Returns the ``n`` latest (ties by query_id).  The limit is the point of the
    report; Spark keeps only the top ``n`` per task before merging them.
    """
    hits = log.where(
        (F.col("user") == user)
        & F.col("is_initial_query")
        & (F.col("type") == FINISHED)
        & F.col("query").like(pattern)
    )
    return hits.orderBy(F.col("event_time").desc(), F.col("query_id")).limit(n).select("event_time", "query", "query_id")


# The parts of a statement: comments, quoted texts, numbers, words, and what lies between them.
STATEMENT_PARTS = r"--[^\n]*|/\*(?s:.*?)(?:\*/|\z)|'[^']*(?:'|\z)|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|[^A-Za-z0-9_'/-]+|[/-]"
SLOW_MS = 1000


def statement_shape(query: Column) -> Column:
    """A statement without its comments and values, so that runs of one report look alike; rows after VALUES are left out."""
    parts = F.regexp_extract_all(query, F.lit(STATEMENT_PARTS), F.lit(0))
    end = F.array_position(F.transform(parts, F.upper), "VALUES").cast("int")
    kept = F.when(end > 0, F.slice(parts, F.lit(1), F.greatest(end, F.lit(1)))).otherwise(parts)
    plain = lambda part: F.when(part.startswith("--") | part.startswith("/*"), " ").when(part.rlike("^['0-9]"), "?").otherwise(part)
    return F.trim(F.regexp_replace(F.array_join(F.transform(kept, plain), ""), r"[ \t\r\n]+", " "))


def statement_performance(log: DataFrame) -> DataFrame:
    """Runs, failures, times and rows read per shape of statement, from the end of each run."""
    ended = log.where(F.col("type") != "QueryStart").withColumn("done", F.col("type") == FINISHED)
    ended = ended.select(statement_shape(F.col("query")).alias("shape"), "done", *[F.when(F.col("done"), F.col(c)).alias(c) for c in ("query_duration_ms", "read_rows")])
    at = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY query_duration_ms)").cast("bigint")
    return ended.groupBy("shape").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("done")).alias("failures"),
        at(0.5).alias("median_ms"),
        at(0.95).alias("p95_ms"),
        F.count_if(F.col("query_duration_ms") >= SLOW_MS).alias("slow_runs"),
        F.coalesce(F.sum("read_rows"), F.lit(0)).alias("read_rows"),
    )
