"""Benchmark decontamination: find and remove test passages in training documents.

Every benchmark item is cut into windows of ten words.  A small bit table made
of the windows' fingerprints is embedded in the scan of the documents, so that
nearly all document windows are ruled out where they are read; the words of
the few that remain are compared with the benchmark's windows by an exact join.
Only DataFrame functions run, and no document text is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.stored import broadcast_if_small, text_key

WINDOW_WORDS = 10
# Everything that is not a digit, a-z or outside ASCII separates words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bits of the table per benchmark window, and the largest table (8 MB).  A
# fuller table only lets more windows through to the exact join.
BITS_PER_WINDOW = 256
MAX_BITS = 1 << 26


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalised_words(text: Column) -> Column:
    """The words of ``text``, an empty array for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def _fingerprint(words: Column, start: Column, length: int) -> Column:
    """Hash of three words of the window at ``start`` (from 0): equal windows have equal fingerprints."""
    picks = sorted({0, length // 2, length - 1})
    return F.xxhash64(F.lit(length), *[F.get(words, start + p) for p in picks])


def _gram(words: Column, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item_id, gram, length, fingerprint) of every window of ``window`` words.

    An item with fewer words is one window; an item without words has none.
    """
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    full = items.where(F.size("words") >= window).select(
        "item_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("start")
    )
    parts = [
        full.select("item_id", _gram(F.col("words"), F.col("start"), window).alias("gram"), F.lit(window).alias("length"),
                    _fingerprint(F.col("words"), F.col("start"), window).alias("fingerprint"))
    ]
    for n in range(1, window):
        parts.append(
            items.where(F.size("words") == n).select(
                "item_id", _gram(F.col("words"), F.lit(0), n).alias("gram"), F.lit(n).alias("length"),
                _fingerprint(F.col("words"), F.lit(0), n).alias("fingerprint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _bit_table(windows: DataFrame, n_windows: int) -> tuple[Column, int]:
    """The fingerprints as a literal array of 64-bit words, and its number of words (a power of two)."""
    bits = 1 << 12
    while bits < min(MAX_BITS, BITS_PER_WINDOW * n_windows):
        bits *= 2
    size = bits // 64
    rows = (
        windows.select(_word_of("fingerprint", size).alias("word"), F.col("fingerprint").bitwiseAND(F.lit(63)).alias("bit"))
        .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit AS INT))")).alias("bits")).collect()
    )
    table = [0] * size
    for r in rows:
        table[r["word"]] = r["bits"]
    # Split and cast are folded into one array literal before the scan starts.
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), size


def _word_of(fingerprint: str | Column, size: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 6).bitwiseAND(F.lit(size - 1)).cast("int")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs`` with the benchmark passages that its text holds.

    Columns: doc_id, text_key, n_words, n_hit (words inside any occurrence of
    a benchmark window), items (sorted ids of those items, as strings), spans
    (array of start and end word positions, end excluded, merged).  Null and
    empty texts have no words; rows that repeat a doc_id are judged one by one.
    """
    windows = benchmark_windows(benchmark, window).persist()
    lengths = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    n_windows = sum(lengths.values())
    words = F.col("words")
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_key().alias("text_key"),
        normalised_words(F.col("text")).alias("words"),
    )
    if lengths:
        table, size = _bit_table(windows, n_windows)

        def maybe(length: int) -> Column:
            def known(i: Column) -> Column:
                # exists() over one element names the fingerprint, so that it is computed once.
                return F.exists(
                    F.array(_fingerprint(words, i, length)),
                    lambda mark: F.getbit(F.get(table, _word_of(mark, size)), mark.bitwiseAND(F.lit(63)).cast("int")) == 1,
                )

            starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
            return F.transform(
                F.filter(F.coalesce(starts, F.array().cast("array<int>")), known),
                lambda i: F.struct(i.alias("start"), (i + length).alias("end"), _gram(words, i, length).alias("gram")),
            )

        candidates = F.concat(*[maybe(n) for n in sorted(lengths)])
    else:
        candidates = F.array().cast("array<struct<start:int,end:int,gram:string>>")
    found = found.select("row", "doc_id", "text_key", F.size(words).alias("n_words"), F.explode_outer(candidates).alias("at"))
    grams = broadcast_if_small(windows.select("gram", "item_id"), n_windows)
    found = found.select("row", "doc_id", "text_key", "n_words", "at.*").join(grams, "gram", "left")
    hit = F.col("item_id").isNotNull()
    found = found.groupBy("row", "doc_id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(F.when(hit, F.struct("start", "end")))).alias("hits"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    spans = F.aggregate("hits", F.array().cast("array<struct<start:int,end:int>>"), _merge)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("spans", spans).select(
        "doc_id", "text_key", F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"), "items", "spans"
    )


def _merge(spans: Column, hit: Column) -> Column:
    """Append ``hit`` to the sorted ``spans``, or widen the last of them if they touch."""
    last = F.element_at(spans, -1)
    widened = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
    touches = (F.size(spans) > 0) & (hit["start"] <= F.try_element_at(spans, F.lit(-1))["end"])
    return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(widened))).otherwise(
        F.concat(spans, F.array(hit))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns as they were."""
    hits = find_passages(docs, benchmark, window).where("n_hit > 0").select(F.col("text_key").alias("__key")).distinct()
    return docs.withColumn("__key", text_key()).join(hits, "__key", "left_anti").select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the words of benchmark passages, and the gaps after them, cut out of their texts."""
    hits = find_passages(docs, benchmark, window).where("n_hit > 0").select(F.col("text_key").alias("__key"), F.col("spans").alias("__spans"))
    joined = docs.withColumn("__key", text_key()).join(hits.dropDuplicates(["__key"]), "__key", "left")
    gap, word = WORD_GAP[:-1], "[^" + WORD_GAP[1:-1]
    pieces = F.regexp_extract_all("text", F.lit(f"{word}+{gap}*"), F.lit(0))
    lead = F.regexp_extract("text", f"^{gap}*", 0)
    kept = F.filter(pieces, lambda p, i: ~F.exists("__spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return joined.withColumn("text", text).select(*docs.columns)


def benchmark_contamination(spark, source_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items those are from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
