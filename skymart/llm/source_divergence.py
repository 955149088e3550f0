"""How far the sources of each language differ in what they write about.

Every source of a language has a smoothed share for each term of the language's
vocabulary.  Two sources are as far apart as these shares are, summed over all
terms.  Most terms are rare, so long stretches of the vocabulary have the same
few counts in many sources.

That is why the counts of a source are kept as a segment tree whose equal
subtrees are one node, shared by all sources.  Two trees are compared by
walking both at once; a pair of nodes is priced once, wherever it comes up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.stored import store
from skymart.llm.words import portions, term_bytes, terms

TERMS = term_bytes(digits=False)
UNIT = 1_000_000_000  # shares are whole numbers of billionths
COUNTING_BYTES = 32 << 20  # of text, counted before any row leaves the task
CELLS = 250_000  # counts, sources times terms, that one group of terms holds


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: its occurrences and the documents with it, added up for many texts."""
    for batch in portions(batches, size=COUNTING_BYTES):
        words, starts = terms(batch["text"], TERMS)
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        held, times = np.unique(row << 32 | words.indices.to_numpy(), return_counts=True)
        pairs, at, docs = np.unique(group[held >> 32] << 32 | held & 0xFFFFFFFF, return_inverse=True, return_counts=True)
        total = np.bincount(at, times, len(pairs)).astype(np.int64)
        which = pairs >> 32
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(which // max(1, len(source.dictionary)))), source.dictionary.take(pa.array(which % max(1, len(source.dictionary)))),
             words.dictionary.take(pa.array(pairs & 0xFFFFFFFF)).cast(pa.string()), pa.array(total), pa.array(docs)],
            names=["lang", "source", "term", "n", "docs"],
        )


def shares(counts: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / size), exact for counts of any size."""
    if counts.max(initial=0) > 2**63 // UNIT - 3:
        counts = counts.astype(object)
    return (1 + UNIT * (counts + 2) // size).astype(np.int64)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


class CountTrees:
    """Segment trees over the rows of ``counts``, with one node for all equal subtrees."""

    def __init__(self, counts: np.ndarray):
        self.kinds, nodes = np.unique(counts, return_inverse=True)  # a leaf is a count
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        nodes = np.pad(nodes.reshape(counts.shape), ((0, 0), (0, width - counts.shape[1])), constant_values=len(self.kinds))
        self.levels = []
        while nodes.shape[1] > 1:
            pairs, nodes = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append((pairs >> 32, pairs & 0xFFFFFFFF))
        self.roots = nodes[:, 0]

    def distance(self, a: int, b: int, p: np.ndarray, q: np.ndarray) -> int:
        """Sum of the distances of all leaves of trees ``a`` and ``b``; ``p`` and ``q`` are the shares of their counts."""
        x, y, known = self.roots[a : a + 1], self.roots[b : b + 1], []
        for left, right in reversed(self.levels):
            pairs, places = np.unique(np.concatenate([left[x] << 32 | left[y], right[x] << 32 | right[y]]), return_inverse=True)
            known.append(places.reshape(2, -1))
            x, y = pairs >> 32, pairs & 0xFFFFFFFF
        # Leaves beyond the last term add nothing.
        p, q = np.append(p, 1), np.append(q, 1)
        value = np.where(x < len(self.kinds), distance(p[x], q[y]), 0)
        for places in reversed(known):
            value = value[places[0]] + value[places[1]]
        return int(value[0])


PRICED = "lang string, part string, source string, item string, value bigint"


def _priced(top: int):
    """For one group of a language's terms: its part of the distance of all pairs of sources, and each source's most typical terms."""

    def run(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        heads, rows = table.filter(table["term"].is_null()), table.filter(table["term"].is_valid())
        sizes = dict(zip(heads["source"].to_pylist(), heads["n"].to_pylist()))
        whole = sizes.pop(None)
        names = sorted(sizes)
        found = rows["term"].combine_chunks().dictionary_encode()
        places = {s: i for i, s in enumerate(names)}
        counts = np.zeros((len(names), len(found.dictionary)), np.int64)
        counts[[places[s] for s in rows["source"].to_pylist()], found.indices.to_numpy()] = rows["n"].to_numpy()
        # Terms of like frequency side by side have more subtrees in common.
        order = np.argsort(-counts.sum(axis=0), kind="stable")
        counts, words = counts[:, order], found.dictionary.take(pa.array(order)).to_pylist()
        trees = CountTrees(counts)
        by_kind = [shares(trees.kinds, sizes[s]) for s in names]
        out = [(lang, "pair", a, b, trees.distance(i, j, by_kind[i], by_kind[j])) for i, a in enumerate(names) for j, b in enumerate(names[:i])]
        common, rank = shares(counts.sum(axis=0), whole), np.argsort(np.argsort(np.array([w.encode() for w in words], object)))
        for i, name in enumerate(names):
            own = by_kind[i][np.searchsorted(trees.kinds, counts[i])]
            some = np.flatnonzero((counts[i] > 0) & (own > common))
            value = distance(own[some], common[some])
            out += [(lang, "term", name, words[some[k]], int(value[k])) for k in np.lexsort((rank[some], -value))[:top]]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()])], names=["lang", "part", "source", "item", "value"])

    return run


def divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs`` (text, lang, source).

    Part ``pair`` has the distance to each other source of the language, part
    ``term`` the ``top`` terms that the source uses more than its language
    does.  Only terms in at least ``least_docs`` documents of the language
    count.  Null text, lang and source are ''.  A language without such terms
    has distances of 0; a source alone in its language has no pairs.
    """
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = plain.mapInArrow(_counts, "lang string, source string, term string, n bigint, docs bigint")
    # One shuffle serves the sums per source and the check per language.
    counted = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counted = counted.withColumns({"holders": F.sum("docs").over(term), "leads": F.col("source") == F.min("source").over(term)})
    kept = store(counted.where(F.col("holders") >= least_docs).select("lang", "source", "term", "n", "leads"), "term-counts")

    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("leads").alias("terms"))
    none = plain.select("lang", "source").distinct().selectExpr("*", "0L AS n", "0L AS terms")
    groups = sums.unionByName(none).groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("terms").alias("terms"))
    lang = Window.partitionBy("lang")
    groups = store(groups.withColumns({"terms": F.sum("terms").over(lang), "whole": F.sum("n").over(lang), "cells": F.count("*").over(lang)}), "source-sizes")
    blocks = 1 + (groups.agg(F.max(F.col("cells") * F.col("terms"))).first()[0] or 0) // CELLS

    # Each group of terms gets the sizes of all sources, and of the language as the source null.
    size = lambda n: (F.col(n) + 2 * F.col("terms")).alias("n")
    heads = groups.select("lang", "source", size("n")).unionByName(
        groups.groupBy("lang").agg(F.max("whole").alias("whole"), F.max("terms").alias("terms")).select("lang", F.lit(None).cast("string").alias("source"), size("whole"))
    ).select("lang", F.expr(f"explode(sequence(0L, {blocks - 1}L)) AS block"), "source", F.lit(None).cast("string").alias("term"), "n")
    rows = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "n")
    priced = rows.unionByName(heads).groupBy("lang", "block").applyInArrow(_priced(top), PRICED)

    priced = priced.groupBy("lang", "part", "source", "item").agg(F.sum("value").alias("value"))
    both = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    both = priced.select("lang", "part", F.explode(F.coalesce(both, F.array(F.struct("source", "item")))).alias("to"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = both.select("lang", "to.source", "part", "to.item", "value").withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark, source_dir: str) -> DataFrame:
    """The sources of each language beside each other, and the terms that set each one apart."""
    return divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
