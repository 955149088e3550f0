"""Remove passages that an earlier document already holds.

Every word starts a suffix of its text.  In the suffix tree of all texts, the
suffixes that share their first 13 words hang below one deep node; the node's
smallest document keeps the passage, all others lose it.  The tree is built in
parts: suffixes are dealt out by their first words, and prefixes that too many
suffixes share are made longer, until the suffixes of each fit in memory.  Each
group of prefixes gives one subtree, cut at a depth of 13 words, as nothing
below it matters; a path from the root to that depth is known by the hash of
its words.  A passage so frequent that its whole window is too large for
a group is a deep node already, and only its smallest document is looked up.

Most suffixes share no long prefix with any other.  So a first pass looks at
anchors only: of the five-word runs in a window of 13 words, the one with the
smallest hash.  Equal windows have equal anchors, and only windows around
anchors that several documents share go on to the groups.  Every task merges
what it has read before it sends it: what its own documents show to repeat goes
straight to the text that loses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.stored import broadcast_if_small, store, text_key
from skymart.llm.words import mix, portions, window_hashes, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Lengths that a prefix can have, in words.
PREFIX_WORDS = (2, 5, WINDOW_WORDS)
# Suffixes below one prefix, at most: about 30 MB.
GROUP_SUFFIXES = 1_000_000
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others


def _anchored(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The words of the texts, and of each window: its place among them, text, start in the text, anchor hash and anchor position."""
    words, starts = word_hashes(texts)
    runs = window_hashes(words, ANCHOR_WORDS)
    counts = np.maximum(np.diff(starts) - WINDOW_WORDS + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[text] + start
    size = max(len(words) - WINDOW_WORDS + 1, 0)
    best, where = runs[:size].copy(), np.zeros(size, np.int8)
    for k in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        other = runs[k : k + size]
        less = other < best
        best[less], where[less] = other[less], k
    return words, at, text, start, best[at], start + where[at]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each text.  Of one that several texts of a batch share, only one text asks for others; all know."""
    for batch in portions(batches):
        _, _, text, _, anchor, place = _anchored(batch["text"])
        if not len(text):
            continue
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (place[1:] != place[:-1])])
        text, anchor, place = text[new], anchor[new], place[new]
        keys = batch["text_key"].to_numpy()[text]
        order = np.lexsort((keys, anchor))
        a, k = anchor[order], keys[order]
        first = np.concatenate([[True], a[1:] != a[:-1]])
        group = np.cumsum(first) - 1
        least = k[first][group]
        shared = np.bincount(group, k != least)[group] > 0
        # A text that need not ask gets a key of its own, which spreads a hot anchor's rows.
        a = np.where(shared & (k != least), mix(k.view(np.uint64) + place[order].astype(np.uint64)), a)
        yield pa.RecordBatch.from_arrays(
            [_signed(a), pa.array(k), pa.array(place[order].astype(np.int32)), pa.array(shared)], names=["anchor", "text_key", "place", "shared"]
        )


class Suffixes(NamedTuple):
    """Suffixes of a batch of texts that begin around shared anchors."""

    words: np.ndarray  # of the whole batch
    at: np.ndarray  # where each suffix begins among them
    start: np.ndarray  # where it begins in its text
    window: np.ndarray  # the hash of its first 13 words
    ids: np.ndarray
    keys: np.ndarray
    known: np.ndarray  # whether a smaller document of the batch has the same window


def _suffixes(batch: pa.RecordBatch) -> Suffixes:
    words, at, text, start, _, place = _anchored(batch["text"])
    places = batch["places"]
    wanted = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy()) << 32 | places.flatten().to_numpy()
    some = np.isin(text << 32 | place, wanted)
    at, text, start = at[some], text[some], start[some]
    ids = batch["doc_id"].fill_null(NO_ID).to_numpy()[text]
    window = window_hashes(words, WINDOW_WORDS)[at]
    return Suffixes(words, at, start, window, ids, batch["text_key"].to_numpy()[text], _below_shared_nodes(window, ids))


def _below_shared_nodes(window: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which suffixes hang below a deep node that a smaller document has too.

    Put in order, the suffixes are the leaves of their tree, and a deep node
    ends where the window changes from one leaf to the next.
    """
    out = np.zeros(len(ids), bool)
    if len(ids):
        order = np.argsort(window)
        leaves, of = window[order], ids[order]
        first = np.concatenate([[True], leaves[1:] != leaves[:-1]])
        out[order] = of > np.minimum.reduceat(of, np.flatnonzero(first))[np.cumsum(first) - 1]
    return out


def _prefixes(s: Suffixes, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shortest prefix of each suffix that is not ``frequent`` (by length), and whether it is longer than all that were counted."""
    prefix, longest = window_hashes(s.words, PREFIX_WORDS[0])[s.at], np.ones(len(s.at), bool)
    for length, known in zip(PREFIX_WORDS[1:], frequent):
        longest = np.isin(prefix, known)
        prefix = np.where(longest, window_hashes(s.words, length)[s.at], prefix)
    return prefix, longest


def _prefix_counts(frequent: list[np.ndarray]):
    """Suffixes and smallest document below each prefix that has the next length after those in ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            s = _suffixes(batch)
            prefix, longest = _prefixes(s, frequent)
            some = longest & ~s.known
            found, group, n = np.unique(prefix[some], return_inverse=True, return_counts=True)
            least = np.full(len(found), NO_ID)
            np.minimum.at(least, group, s.ids[some])
            yield pa.RecordBatch.from_arrays([_signed(found), pa.array(n, pa.int64()), pa.array(least)], names=["prefix", "n", "least"])

    return run


def _frequent_prefixes(texts: DataFrame, limit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Prefixes of each length with over ``limit`` suffixes, and the smallest document of those that are whole windows.

    There is at most one for each ``limit`` suffixes and length, so they fit on the driver.
    """
    frequent: list[np.ndarray] = []
    least = np.empty(0, np.int64)
    while len(frequent) < len(PREFIX_WORDS):
        counts = texts.mapInArrow(_prefix_counts(frequent), "prefix bigint, n bigint, least bigint").groupBy("prefix")
        found = counts.agg(F.sum("n").alias("n"), F.min("least").alias("least")).where(F.col("n") > limit).toArrow()
        if not found.num_rows:
            break
        prefix, least = found["prefix"].to_numpy().view(np.uint64), found["least"].to_numpy()
        order = np.argsort(prefix)
        frequent.append(prefix[order])
        least = least[order]
    return frequent, least


GROUPED = "bucket int, windows binary, ids binary, keys binary, starts binary, ends binary"


def _grouped(buckets: int, frequent: list[np.ndarray], least: np.ndarray):
    """Suffixes packed by group of prefixes; spans that are known to repeat are packed by text, in groups of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            s = _suffixes(batch)
            if not len(s.at):
                continue
            known, open_ = s.known.copy(), ~s.known
            if len(frequent) == len(PREFIX_WORDS):
                node = np.minimum(np.searchsorted(frequent[-1], s.window), len(least) - 1)
                deep = frequent[-1][node] == s.window
                known |= deep & (s.ids > least[node])
                open_ &= ~deep
            rows = []
            for bucket, part in _parts(_prefixes(s, frequent[: len(PREFIX_WORDS) - 1])[0], np.flatnonzero(open_), buckets):
                rows.append((bucket, s.window[part].tobytes(), s.ids[part].tobytes(), s.keys[part].tobytes(), s.start[part].astype(np.int32).tobytes(), b""))
            keys, starts, ends = _spans(s.keys[known], s.start[known])
            for bucket, part in _parts(keys.view(np.uint64), np.arange(len(keys)), buckets):
                rows.append((buckets + bucket, b"", b"", keys[part].tobytes(), starts[part].tobytes(), ends[part].tobytes()))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int32()] + [pa.binary()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "windows", "ids", "keys", "starts", "ends"])

    return run


def _parts(values: np.ndarray, rows: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """``rows`` by the bucket that their value falls into."""
    bucket = (mix(values[rows]) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            yield int(bucket[part[0]]), rows[part]


def _spans(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that follow each other in a text, as one span: text key, first word, end."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order].astype(np.int32)
    if not len(keys):
        return keys, starts, starts
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)]))
    last = np.concatenate([first[1:], [len(keys)]]) - 1
    return keys[first], starts[first], starts[last] + np.int32(WINDOW_WORDS)


def _subtree(table: pa.Table) -> pa.Table:
    """The spans that the texts of one group lose."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    keys, starts, ends = join("keys", np.int64), join("starts", np.int32), join("ends", np.int32)
    if not len(ends):
        hit = _below_shared_nodes(join("windows", np.uint64), join("ids", np.int64))
        keys, starts, ends = _spans(keys[hit], starts[hit])
    return pa.table({"text_key": pa.array(keys), "start": pa.array(starts), "end": pa.array(ends)})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of one text that overlap or touch, as one: windows that follow each other come from different subtrees."""
    for batch in batches:
        spans = batch["spans"]
        row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy()) << 32
        start, end = (row | part.to_numpy() for part in spans.flatten().flatten())
        reach = np.maximum.accumulate(end)
        first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])) if len(row) else row
        last = np.concatenate([first[1:], [len(row)]]) - 1 if len(row) else row
        parts = [pa.array((side & 0xFFFFFFFF).astype(np.int32)) for side in (start[first], reach[last])]
        edges = np.searchsorted(row[first], np.arange(batch.num_rows + 1) << 32).astype(np.int32)
        merged = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(parts, names=["start", "end"]))
        yield pa.RecordBatch.from_arrays([batch["text_key"], merged], names=["text_key", "spans"])


def repeated_spans(docs: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(text_key, spans): per text the word ranges, end excluded, that a document with a smaller doc_id also holds.

    ``group_suffixes`` bounds the suffixes below one prefix, and so the memory of a task.
    """
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    anchors = texts.select("text_key", "text").mapInArrow(_anchors, "anchor bigint, text_key bigint, place int, shared boolean")
    shared = anchors.selectExpr(
        "text_key", "place", "shared", "min(text_key) OVER (PARTITION BY anchor) AS low", "max(text_key) OVER (PARTITION BY anchor) AS high"
    ).where("shared OR low < high")
    places = store(shared.groupBy("text_key").agg(F.collect_set("place").alias("places")), "shared-anchors")
    size = places.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.size("places")), F.lit(0)).alias("places")).first()
    # A place is 4 bytes; count one row for each 50 of them when the size of a broadcast is checked.
    joined = texts.join(broadcast_if_small(places, size["rows"] + size["places"] // 50), "text_key")
    around = store(joined.select("doc_id", "text_key", "text", "places"), "texts-with-anchors")
    most = size["places"] * (WINDOW_WORDS - ANCHOR_WORDS + 1)
    frequent, least = _frequent_prefixes(around, group_suffixes) if most > group_suffixes else ([], np.empty(0, np.int64))
    suffixes = around.mapInArrow(_grouped(1 + most // (2 * group_suffixes), frequent, least), GROUPED)
    spans = suffixes.groupBy("bucket").applyInArrow(_subtree, "text_key bigint, start int, end int")
    lists = spans.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return lists.mapInArrow(_merged, lists.schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        totals, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            if spans.is_valid:
                flat = spans.values.flatten()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, flat[0].to_numpy(), 1)
                np.add.at(edge, flat[1].to_numpy(), -1)
                words = [w for w, n in zip(words, np.cumsum(edge).tolist()) if not n]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeats(docs: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed, and the text that is left, its words parted by one space.

    A word goes if it lies in a run of 13 words that also starts in a document
    with a smaller doc_id.  Rows with equal doc_id never take text from each
    other; a null doc_id counts as the largest.  Null texts have no words.
    """
    spans = store(repeated_spans(docs, group_suffixes), "repeated-spans")
    size = spans.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.size("spans")), F.lit(0)).alias("spans")).first()
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    joined = texts.join(broadcast_if_small(spans, size["rows"] + size["spans"] // 20), "text_key", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def deduplicated_text(spark, source_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, as a checksum of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
