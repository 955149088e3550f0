"""Rank a corpus for a set of query items by the terms they share.

A document's score depends on two things only: how often it holds each term of
the items, and a number that follows from its length.  Documents that agree in
both form a class.  A class is scored once, however many copies it stands for,
and its members are looked up only for the classes that rank high.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.stored import broadcast_if_small, store
from skymart.llm.words import portions, term_bytes, terms

TERMS = term_bytes(digits=True)
# Items whose texts are sent to every task at once; more of them are ranked in turn.
ITEM_BYTES = 32 << 20
# Pairs of a class's term and an item that holds it, added up at a time.
PAIRS = 4_000_000
LAST = 2**63 - 1  # documents without an id come after all others


def _bags(vocabulary: pa.Array):
    """Per document its number of terms and its bag: numbers of the vocabulary's terms in it, then how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, starts = terms(batch["text"], TERMS)
            known = pc.index_in(words.dictionary, vocabulary.cast(words.dictionary.type)).fill_null(-1).to_numpy(zero_copy_only=False)
            term = known[words.indices.to_numpy()].astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(starts))[term >= 0]
            pairs, times = np.unique(row << 32 | term[term >= 0], return_counts=True)
            edges = np.searchsorted(pairs >> 32, np.arange(batch.num_rows + 1))
            number, times = (pairs & 0xFFFFFFFF).astype("<u4"), times.astype("<u4")
            bags = [number[a:b].tobytes() + times[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.diff(starts)), pa.array(bags, pa.binary())], names=["doc_id", "n_terms", "bag"]
            )

    return run


def _opened(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences for all terms of ``bags``."""
    parts = [np.frombuffer(b.as_buffer(), "<u4").reshape(2, -1) for b in bags]
    both = np.concatenate([np.empty((2, 0), "<u4"), *parts], axis=1).astype(np.int64)
    return np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts]), both[0], both[1]


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term occurs, added up for all classes of a task."""
    found = np.zeros(0, np.int64)
    for batch in batches:
        row, term, _ = _opened(batch["bag"])
        size = max(len(found), term.max(initial=-1) + 1)
        found = np.pad(found, (0, size - len(found)))
        np.add.at(found, term, batch["members"].to_numpy()[row])
    some = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["term", "holders"])


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each item: by score, then by smallest member."""
    order = np.lexsort((first, -score, item))
    ranked = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _scored(weights: np.ndarray, holders: np.ndarray, edges: np.ndarray, n_items: int, k: int):
    """The ``k`` best classes of a task for each item.

    ``holders[edges[t]:edges[t + 1]]`` are the items that hold term t.  Scores
    are sums of whole numbers below 2^53, so adding them as floats is exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, first, m = (np.empty(0, np.int64) for _ in range(4))
        bags, floor = np.empty(0, object), np.zeros(n_items, np.int64)
        for batch in batches:
            row, term, times = _opened(batch["bag"])
            fit, low = batch["m"].to_numpy(), batch["first"].to_numpy()
            points = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * fit[row]))
            spread = np.diff(edges)[term]
            # Whole classes go together, as many as the two limits allow.
            work = np.bincount(row, spread, len(fit)).cumsum() // PAIRS + np.arange(len(fit)) * n_items // PAIRS
            for a, b in _runs(work):
                i, j = np.searchsorted(row, (a, b))
                n = spread[i:j]
                place = np.repeat(edges[term[i:j]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                cell = np.repeat((row[i:j] - a) * n_items, n) + holders[place]
                total = np.bincount(cell, np.repeat(points[i:j], n), (b - a) * n_items).astype(np.int64).reshape(b - a, n_items)
                at, it = np.nonzero((total > 0) & (total >= floor))
                merged = [np.concatenate(x) for x in ((item, it), (score, total[at, it]), (first, low[a + at]), (m, fit[a + at]))]
                best = _best(*merged[:3], k)
                kept = best >= len(item)
                names = np.empty(len(best), object)
                names[~kept] = bags[best[~kept]]
                names[kept] = [batch["bag"][int(a + at[x - len(item)])].as_py() for x in best[kept]]
                item, score, first, m = (x[best] for x in merged)
                bags = names
                full = np.bincount(item, minlength=n_items) == k
                floor = np.where(full, score[np.maximum(np.searchsorted(item, np.arange(n_items), "right") - 1, 0)] if len(item) else 0, 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(first), pa.array(m), pa.array(bags, pa.binary())],
                                         names=["item", "score", "first", "m", "bag"])

    return run


def _runs(labels: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of equal labels."""
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _number(order: list[Column], *by: str) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))


def _rank(docs: DataFrame, items: list, k: int) -> DataFrame:
    """(item, rank, doc_id, score) for ``items``, a list of texts that a task can hold."""
    words, starts = terms(pa.array(items, pa.string()), TERMS)
    pairs = np.unique(words.indices.to_numpy().astype(np.int64) << 32 | np.repeat(np.arange(len(items)), np.diff(starts)))
    edges = np.searchsorted(pairs >> 32, np.arange(len(words.dictionary) + 1))
    bags = store(docs.select("doc_id", "text").mapInArrow(_bags(words.dictionary), "doc_id bigint, n_terms bigint, bag binary"), "term-bags")
    n, total = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # 90 * n_terms * n may pass 64 bits in a very large corpus.
    fit = F.expr(f"10 + CAST(CAST(90 AS DECIMAL(38, 0)) * n_terms * {n} DIV {max(total, 1)} AS BIGINT)")
    bags = bags.where("octet_length(bag) > 0").withColumn("m", fit)
    order = F.coalesce("doc_id", F.lit(LAST))
    classes = store(bags.groupBy("m", "bag").agg(F.count("*").alias("members"), F.min(order).alias("first")), "term-classes")
    found = np.zeros(len(words.dictionary), np.int64)
    for row in classes.select("bag", "members").mapInArrow(_holders, "term bigint, holders bigint").groupBy("term").sum("holders").collect():
        found[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in found.tolist()], np.int64)
    scored = classes.select("bag", "m", "first").mapInArrow(
        _scored(weights, pairs & 0xFFFFFFFF, edges, len(items), k), "item bigint, score bigint, first bigint, m bigint, bag binary"
    )
    top = store(scored.withColumn("place", _number([F.desc("score"), F.asc("first")], "item")).where(F.col("place") <= k).drop("place"), "top-classes")
    wanted = top.select("m", "bag").distinct()
    size = wanted.agg(F.count("*") + F.coalesce(F.sum(F.octet_length("bag")), F.lit(0)) / 200).first()[0]
    members = bags.select("doc_id", "m", "bag").join(broadcast_if_small(wanted, size), ["m", "bag"])
    # Only a class's first members can rank; they are picked in every task before any row moves.
    members = members.withColumn("place", _number([order], "m", "bag")).where(F.col("place") <= k)
    ranked = members.join(broadcast_if_small(top, size), ["m", "bag"]).withColumn("rank", _number([F.desc("score"), order], "item"))
    return ranked.where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Equal scores rank by
    doc_id, missing ones last; documents that share no term with an item, or
    score 0, are not listed.  Null and empty texts have no terms.  Equal rows
    of ``items`` count once; rows that share an item_id only are ranked apart.
    Every document is scored: items are taken in blocks, documents never cut.
    """
    spark, items = docs.sparkSession, store(items.select("item_id", "text").distinct(), "search-items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = _rank(docs, [r.text for r in rows], k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = part if out is None else out.unionByName(part)
    return out


def benchmark_neighbours(spark, source_dir: str) -> DataFrame:
    """The ten documents of the corpus that are closest to each benchmark item by weighted terms."""
    return rank_documents(*(spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark")))
