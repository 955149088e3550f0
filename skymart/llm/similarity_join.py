"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

All shingles have one global order: rare ones first, by hash, frequent ones
last.  If two sets are similar enough, their smallest common shingles lie in a
short prefix of both.  Rare prefix shingles are indexed one by one.  Documents
that consist mostly of frequent shingles (boilerplate) would all meet at those,
so their prefixes are extended and combinations of two frequent shingles are
indexed instead.  Sets that meet at any key are compared in full.

Equal sets count as one node throughout, so thousands of copies cost no more
than one document.  Sets that meet are gathered around the smallest node of
their key; large gatherings are split into blocks that are compared two by
two.  Comparing grows components instead of listing pairs: a set that has
joined a component is not compared with its members again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.components import connected_components
from skymart.llm.stored import broadcast_if_small, store, text_key
from skymart.llm.words import mix, portions, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A shingle is a candidate for the frequent class if so many different
# documents of one batch share it.  Which shingles are in the class decides
# the order of the index, never the result; the class is kept small enough to
# be sent to every task.
BATCH_SHARED = 3
FREQUENT_FROM = 10
FREQUENT_MOST = 200_000
# Sets up to this size index pairs of frequent shingles, larger ones single
# shingles; sets between 80 % of it and it do both, so that no link is lost.
PAIRED_SIZE = 200
BLOCK_SETS = 1000


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingles; a text with fewer words is one shingle, one without words has none."""
    words, starts = word_hashes(texts, lower=True)
    grams = window_hashes(words, n)
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        elif b > a:
            yield window_hashes(words[a:b], int(b - a)) ^ np.uint64(b - a)
        else:
            yield np.empty(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    spread = mix(shingles + np.uint64(len(shingles)))
    return int(np.bitwise_xor.reduce(mix(spread * np.uint64(3))) ^ np.add.reduce(spread)) if len(shingles) else 0


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and name; the batch's widely shared shingles ride on its first row."""
    for batch in portions(batches):
        if not batch.num_rows:
            continue
        nodes, sizes, distinct = [], [], {}
        for s in shingle_sets(batch["text"]):
            nodes.append(_node(s))
            sizes.append(len(s))
            distinct.setdefault(nodes[-1], s)
        values, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
        shared = counts >= BATCH_SHARED
        rows = [[{"shingle": int(v), "n": int(c)} for v, c in zip(values[shared].view(np.int64), counts[shared])]]
        kind = pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), _signed(nodes),
             pa.array(rows + [None] * (batch.num_rows - 1), kind)],
            names=["doc_id", "text_key", "n_shingles", "node", "shared"],
        )


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int = SIMILARITY_PERCENT) -> tuple[np.ndarray, int]:
    """The index keys of one set, and how many of its shared keys it may ignore.

    ``frequent`` is the sorted frequent class.  Prefixes are longer than one
    common key needs: two similar sets of rare shingles have at least
    1 + size / 20 keys in common, by the smaller size.  So even if each of
    them ignores its share of keys, they still meet at one.
    """
    size = len(shingles)
    spare = size - -(-size * percent // 100)  # so many shingles may be missing in the other set
    extra = size // 20
    at = np.searchsorted(frequent, shingles)
    known = frequent[np.minimum(at, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(size, bool)
    rare, common = shingles[~known], shingles[known]
    keys = [rare[: spare + 1 + extra]]
    if len(rare) <= spare:
        if size > PAIRED_SIZE * percent // 100 or size <= 5:  # sets of 4 have no pair to share, and sets of 5 can be similar to them
            keys.append(common[: spare + 1 - len(rare)])
        if 5 <= size <= PAIRED_SIZE:
            head = common[: spare + 2 - len(rare)]
            i, j = np.triu_indices(len(head), 1)
            keys.append(mix(mix(head[i]) + head[j]))
    return np.concatenate(keys), extra * 2 // 5 if len(rare) > spare + extra else 0


def _index(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            seen, keys, nodes, slack = set(), [], [], []
            for s in shingle_sets(batch["text"]):
                node = _node(s)
                if len(s) and node not in seen:
                    seen.add(node)
                    own, ignored = prefix_keys(s, frequent)
                    keys.append(own)
                    nodes.append(np.full(len(own), node, np.uint64))
                    slack.append(np.full(len(own), ignored, np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate(keys)), _signed(np.concatenate(nodes)), pa.array(np.concatenate(slack))], names=["key", "node", "slack"]
                )

    return run


def _load_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document and gathering the packed set of shingles."""
    for batch in portions(batches):
        packed = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([batch["node"], batch["places"], packed], names=["node", "places", "shingles"])


def _grow(table: pa.Table) -> pa.Table:
    """Links (a, b) that hold the similar sets of one gathering together: a spanning forest."""
    nodes = table["node"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    links: list[tuple[int, int]] = []
    if len(nodes) > 1:
        flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        parts = [codes[a:b] for a, b in zip(starts[:-1], starts[1:])]
        left = np.argsort(sizes, kind="stable")
        marks = np.zeros(len(flat), bool)
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                x = queue.pop()
                near = (sizes[left] * 100 >= sizes[x] * SIMILARITY_PERCENT) & (sizes[x] * 100 >= sizes[left] * SIMILARITY_PERCENT)
                others = left[near]
                if not len(others):
                    continue
                marks[parts[x]] = True
                joined = np.concatenate([parts[o] for o in others])
                common = np.add.reduceat(marks[joined].astype(np.int64), np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
                marks[parts[x]] = False
                hit = others[common * 100 >= SIMILARITY_PERCENT * (sizes[x] + sizes[others] - common)]
                links += [(int(nodes[x]), int(nodes[h])) for h in hit]
                queue += list(hit)
                left = left[~np.isin(left, hit)]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id.

    Two documents are linked if at least 80 % of the shingles of either lie in
    both.  component_id is the smallest doc_id that links lead to, the
    document's own included.  Texts without words are linked with nothing, not
    even with each other.
    """
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    described = store(
        texts.mapInArrow(
            _describe,
            "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, shared array<struct<shingle:bigint,n:bigint>>",
        ),
        "shingle-sets",
    )
    shared = described.where("shared IS NOT NULL").select(F.inline("shared")).groupBy("shingle").agg(F.sum("n").alias("n"))
    shared = shared.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT_MOST).toArrow()
    frequent = np.sort(shared["shingle"].to_numpy().view(np.uint64))

    # Gather the sets that share a key around the smallest node of that key.
    index = texts.select("text").mapInArrow(_index(frequent), "key bigint, node bigint, slack int")
    meets = store(
        index.selectExpr("node", "slack", "min(node) OVER (PARTITION BY key) AS home", "max(node) OVER (PARTITION BY key) AS top")
        .where("home < top").groupBy("home", "node").agg(F.count("*").alias("keys"), F.max("slack").alias("slack")),
        "gatherings",
    )
    # Chance meetings rest on few keys; a set ignores the weakest as far as its slack allows.
    weakest = Window.partitionBy("node").orderBy("keys", "home").rowsBetween(Window.unboundedPreceding, 0)
    meets = meets.withColumn("ignored", F.sum("keys").over(weakest)).where("ignored > slack")
    # A set stays only where another one has a size that allows them to be similar.
    sizes = described.where("n_shingles > 0").select("node", F.col("n_shingles").alias("size")).distinct()
    by_size = Window.partitionBy("home").orderBy("size", "node")
    meets = store(
        meets.join(sizes, "node")
        .select("home", "node", "size", F.lag("size").over(by_size).alias("below"), F.lead("size").over(by_size).alias("above"))
        .where(f"below * 100 >= size * {SIMILARITY_PERCENT} OR size * 100 >= above * {SIMILARITY_PERCENT}")
        .select("home", "node"),
        "sized-gatherings",
    )
    blocks = meets.groupBy("home").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.col("other")
    places = (
        meets.join(blocks, "home")
        .select("node", "home", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("node").agg(F.collect_list(F.struct("home", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))).alias("places"))
    )
    first = described.where("n_shingles > 0").groupBy("node").agg(F.min("text_key").alias("text_key"))
    wanted = store(places.join(first, "node"), "wanted-sets")
    sets = (
        texts.join(broadcast_if_small(wanted, wanted.count()), "text_key").select("node", "places", "text")
        .mapInArrow(_load_sets, "node bigint, places array<struct<home:bigint,i:int,j:int>>, shingles binary")
        .select("node", F.explode("places").alias("place"), "shingles").select("node", "place.*", "shingles")
    )
    links = sets.groupBy("home", "i", "j").applyInArrow(_grow, "a bigint, b bigint")
    roots = connected_components(links)

    # Label only sets that have copies or links; every other document is its own component.
    copies = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    grouped = copies.join(roots, "node", "left").where("n > 1 OR root IS NOT NULL").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    labels = store(grouped.join(lowest, "root").select("node", "component_id"), "components")
    own_id = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return described.join(broadcast_if_small(labels, labels.count()), "node", "left").select(
        "doc_id", "text_key", "n_shingles", own_id.alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near-duplicates."""
    keep = near_duplicates(docs).where("doc_id <=> component_id").select(F.col("text_key").alias("__key")).distinct()
    return docs.withColumn("__key", text_key()).join(keep, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def duplicate_components(spark, source_dir: str) -> DataFrame:
    """Per document: the number of its distinct five-word shingles and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("text_key")
