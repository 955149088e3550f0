"""Toxicity scores learned by weak supervision.

Many weak voters look at a text: a lexicon of insults, patterns of shouting,
and word stems that are typical of documents labelled toxic, in any language.
A generative model estimates from their votes alone how often each voter is
right, and how much voters repeat each other, and turns the votes into
probabilities.  A linear classifier on word stems is trained on these
probabilities and scores every text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.llm.words import portions

# Labelled documents used for learning, at most about so many.
TRAINING_ROWS = 12_000
VOTERS, FEATURES = 300, 2000
# A stem votes if at least this share of its documents is toxic, and that is so many standard deviations off chance.
VOTER_SHARE, VOTER_DEVIATIONS = 0.6, 4.0
THRESHOLD = 0.3
LEXICON = [
    "bastard", "bitch", "clown", "coward", "creep", "cretin", "disgusting", "dumb", "filth", "fool", "freak", "garbage",
    "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "scum", "shut up", "stupid", "trash", "ugly", "vermin", "worthless",
]
PATTERNS = {"shouting": r"(?:\b[A-Z]{3,}\b\W+){4}", "exclaiming": r"!{2,}", "address": r"(?i)\byou (?:are|re|'re)? ?(?:a|an|such|all)\b"}
STEM_SIZES = (4, 5, 6, 7, 8, 9)
_WORD = re.compile(r"[^\W\d_]+")


def stems(piece: str) -> list[str]:
    """The first letters of each word in a piece of text, in several lengths, so that inflected forms share features; short words whole."""
    return [s for word in _WORD.findall(piece.lower()) for s in [word[:n] for n in STEM_SIZES if len(word) >= n] or [word]]


def _lexicon_stem(entry: str) -> str:
    """The longest stem of an entry's first word."""
    return stems(entry.split()[0])[-1]


def present(texts: pa.Array, vocabulary: dict[str, int]) -> Iterator[np.ndarray]:
    """Per text the sorted distinct indices of the features it has."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lists = pc.utf8_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    known = [[vocabulary[s] for s in stems(w) if s in vocabulary] for w in words.dictionary.to_pylist()]
    some = np.array([bool(k) for k in known], bool)
    codes = words.indices.to_numpy()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    places = np.flatnonzero(some[codes]) if len(codes) else np.empty(0, int)
    bounds = np.searchsorted(places, starts)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique([f for c in np.unique(codes[places[a:b]]) for f in known[c]]).astype(np.int64)


def typical_stems(labelled: DataFrame) -> list[tuple[str, bool]]:
    """Stems with the most telling counts in toxic and other documents, the most telling first, and whether each can vote."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    each = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.left(w, F.lit(n)) for n in STEM_SIZES]))))
    counts = labelled.select("toxic", F.explode(each).alias("stem")).where(F.length("stem") >= STEM_SIZES[0]).groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("all")
    )
    sizes = labelled.agg(F.sum("toxic"), F.count("*")).first()
    share = (sizes[0] or 0) / max(1, sizes[1])
    # Distance from the count expected by chance, in standard deviations.
    telling = (F.col("bad") - F.col("all") * share) / F.sqrt(F.col("all") * max(share * (1 - share), 1e-9) + 0.5)
    votes = (F.col("bad") >= VOTER_SHARE * F.col("all")) & (telling >= VOTER_DEVIATIONS)
    top = counts.where("all >= 3").select("stem", telling.alias("telling"), votes.alias("votes"))
    return [(r["stem"], r["votes"]) for r in top.orderBy(F.desc(F.abs("telling")), "stem").limit(FEATURES).collect()]


def vote_posteriors(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability that each row is toxic, by the votes (rows x voters, 0 or 1) alone.

    Expectation maximisation on a model in which every voter has a rate of
    hits among toxic and among other texts.  Voters that agree beyond what the
    class explains are counted as less than one voter each.  A voter that says
    nothing tells nothing; that all are silent is a vote of its own, against
    toxicity.
    """
    n = votes.sum(1)
    votes = np.hstack([votes, (n == 0)[:, None]])
    p = np.where(n > 1, 0.9, 0.02)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        bad = (p @ votes + 0.05) / (p.sum() + 1)
        good = ((1 - p) @ votes + 0.05) / ((1 - p).sum() + 1)
        useful = bad > good
        useful[-1] = bad[-1] < good[-1]
        apart = votes - (np.outer(p, bad) + np.outer(1 - p, good))
        scale = np.sqrt((apart**2).sum(0)) + 1e-9
        agree = np.clip((apart.T @ apart) / np.outer(scale, scale), 0, 1)
        weight = useful / np.maximum(1, (agree**2).sum(0))
        odds = math.log(prior / (1 - prior)) + votes @ (weight * np.log(bad / good))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - p).max() < 1e-4:
            break
        p = new
    return p


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient steps."""
    target = target.astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), math.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    rate = 4 / (np.square(x).sum(1).max() + 1 + penalty) if len(x) else 1
    ahead, ahead_b = w, b
    for k in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_b))) - target
        new, new_b = ahead - rate * (error @ x + penalty * ahead) / len(x) ** 0.5, ahead_b - rate * error.sum() / len(x) ** 0.5
        ahead, ahead_b, w, b = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b), new, new_b
    return w, b


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, int], np.ndarray, float]:
    """Vocabulary, weights and bias of the classifier.

    ``labels`` has doc_id and toxic; rows with a null in either teach nothing.
    About ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id,
    are used; their votes, not their texts, reach the driver.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = TRAINING_ROWS / max(1, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(labels), "doc_id").persist()
    chosen = typical_stems(sample)
    vocabulary = {s: i for i, (s, _) in enumerate(chosen)}
    for word in LEXICON:
        vocabulary.setdefault(_lexicon_stem(word), len(vocabulary))
    voters = [i for i, (_, votes) in enumerate(chosen) if votes][:VOTERS]
    voters = sorted({*voters, *(vocabulary[_lexicon_stem(w)] for w in LEXICON)})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = [pc.match_substring_regex(batch["text"], p).to_pylist() for p in PATTERNS.values()]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([f.tolist() for f in present(batch["text"], vocabulary)], pa.list_(pa.int64())),
                 pa.array([list(map(bool, p)) for p in zip(*patterns)], pa.list_(pa.bool_()))],
                names=["toxic", "features", "patterns"],
            )

    rows = sample.select("toxic", "text").mapInArrow(features, "toxic int, features array<bigint>, patterns array<boolean>").toArrow().to_pylist()
    sample.unpersist()
    if not rows:
        return vocabulary, np.zeros(len(vocabulary)), -3.0
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, r in enumerate(rows):
        x[i, r["features"]] = 1
    prior = min(0.5, max(0.01, sum(r["toxic"] for r in rows) / len(rows)))
    votes = np.hstack([x[:, voters], np.array([r["patterns"] for r in rows], np.float32)])
    return vocabulary, *fit_linear(x, vote_posteriors(votes, prior))


def with_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """``docs`` with a probability in ``column``, which replaces one of that name; a null or empty text gets that of a text without telling words."""
    vocabulary, weights, bias = learn(docs, labels)
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, at):
            scores = [float(1 / (1 + np.exp(-np.clip(bias + weights[f].sum(), -30, 30)))) for f in present(batch.column(at), vocabulary)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add(column, "double"))


def learnable(labels: DataFrame) -> DataFrame:
    """The labels to learn from; a quarter of all documents, by a checksum of their id, is held out for tests."""
    return labels.where(~_held_out())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are probably toxic."""
    return with_toxicity(docs, learnable(labels), "__toxicity").where(F.col("__toxicity") < THRESHOLD).select(*docs.columns)


def toxicity_scores(spark, source_dir: str) -> DataFrame:
    """Every document's probability to be toxic, and the decision made on it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, learnable(spark.read.parquet(f"{source_dir}/labels.parquet")))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
