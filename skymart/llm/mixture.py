"""Mix sources to target weights.

A source's share of the corpus is raised to a power between 0 (all sources
equal) and 1 (as they are).  The power is found by bisection: the mixture
shall reach a target entropy, but no source may be repeated more often than a
limit.  The weights are then realised as passes over blocks of documents: each
pass takes the blocks of a source in a new order, and the last one stops where
the source's budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.stored import broadcast_if_small

BLOCKS = 256
TARGET_ENTROPY = 0.98  # of the entropy of equal weights
MAX_PASSES = 4.0


def n_tokens(text: Column) -> Column:
    """Tokens of a text, as its words between white space of any kind; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def _weights(tokens: list[int], power: float) -> list[float]:
    total = sum(tokens)
    raised = [(t / total) ** power if t else 0.0 for t in tokens]
    return [r / sum(raised) for r in raised]


def _bisect(holds) -> float:
    """The largest power in [0, 1] for which ``holds``, a test that fails above some power."""
    low, high = 0.0, 1.0
    if holds(high):
        return high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def mixing_weights(tokens: list[int], budget: float, entropy: float = TARGET_ENTROPY, max_passes: float = MAX_PASSES) -> list[float]:
    """Weights of sources with so many ``tokens``; they sum to 1, sources without tokens get 0.

    The least change that reaches ``entropy`` (a share of the largest one) is
    made.  If that would read a source more than ``max_passes`` times for
    ``budget`` tokens, the change is reduced until it does not; where even the
    unchanged shares need more passes, they are kept.
    """
    used = sum(t > 0 for t in tokens)
    if used < 2:
        return [float(t > 0) for t in tokens]

    def spread(power: float) -> float:
        return -sum(w * math.log(w) for w in _weights(tokens, power) if w) / math.log(used)

    def passes(power: float) -> float:
        return max(w * budget / t for w, t in zip(_weights(tokens, power), tokens) if t)

    power = _bisect(lambda p: spread(p) >= entropy)
    if passes(power) > max_passes:
        power = max(power, 1 - _bisect(lambda q: passes(1 - q) <= max_passes))
    return _weights(tokens, power)


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def mix_sources(
    docs: DataFrame, budget_share: float = 1.0, entropy: float = TARGET_ENTROPY, max_passes: float = MAX_PASSES, seed: int = 0
) -> DataFrame:
    """``docs`` in their new proportions: a row for each pass that takes a document.

    ``budget_share`` is the size of the mixture against that of ``docs``.  Adds
    mix_pass (from 0) and mix_position in [0, 1): read in this order, every
    stretch of the mixture has the target weights.  A null source is a source
    of its own.  Only per-block sums and one row per source leave the scan;
    texts are not shuffled.
    """
    sources = docs.select(F.coalesce("source", F.lit("")).alias("s"), _block().alias("b"), n_tokens(F.col("text")).alias("n"))
    blocks = sources.groupBy("s", "b").agg(F.sum("n").alias("n")).persist()
    totals = blocks.groupBy("s").agg(F.sum("n").alias("n")).orderBy("s").collect()
    budget = budget_share * sum(r["n"] for r in totals)
    weights = mixing_weights([r["n"] for r in totals], budget, entropy, max_passes)
    quotas = [(r["s"], float(w * budget / r["n"])) for r, w in zip(totals, weights) if r["n"]]
    quotas = docs.sparkSession.createDataFrame(quotas, "s string, passes double")
    plan = (
        blocks.join(broadcast_if_small(quotas, len(totals)), "s")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("passes").cast("int") - 1))))
    )
    # A pass is a line of length 1; a block covers its share of it, in the pass's own order.
    plan.createOrReplaceTempView("__passes")
    plan = plan.sparkSession.sql(
        f"SELECT *, n / sum(n) OVER (PARTITION BY s, pass) AS width, "
        f"(sum(n) OVER (PARTITION BY s, pass ORDER BY xxhash64(s, b, pass, {int(seed)}), b) - n) / sum(n) OVER (PARTITION BY s, pass) AS start "
        f"FROM __passes"
    ).where("pass + start < passes")
    plan = plan.groupBy("s", "b").agg(F.collect_list(F.struct("pass", "start", "width", "passes")).alias("takes"))
    luck = F.pmod(F.xxhash64("doc_id", F.col("__take.pass"), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    at = F.col("__take.pass") + F.col("__take.start") + luck * F.col("__take.width")
    taken = (
        docs.select("*", F.coalesce("source", F.lit("")).alias("__s"), _block().alias("__b"))
        .join(broadcast_if_small(plan.select(F.col("s").alias("__s"), F.col("b").alias("__b"), F.col("takes").alias("__takes")), len(totals) * BLOCKS), ["__s", "__b"])
        .withColumn("__take", F.explode("__takes"))
        .where(at < F.col("__take.passes"))
    )
    return taken.select(*[docs[c] for c in docs.columns if c not in ("mix_pass", "mix_position")], F.col("__take.pass").alias("mix_pass"), (at / F.col("__take.passes")).alias("mix_position"))


def source_mixture(spark, source_dir: str) -> DataFrame:
    """The corpus mixed to more even sources: which documents each pass takes, and where in the mixture."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_position")
