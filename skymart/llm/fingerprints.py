"""Document fingerprints: hash trees over sections, paragraphs and phrases.

A text's phrases are hashed, a paragraph's hash is that of its phrases, a
section's that of its paragraphs, and the root that of the sections.  Equal
roots mean equal texts.  The fingerprint keeps a short code of each phrase in
its place, so that two fingerprints tell how much of two texts is equal, and
in which sections and paragraphs they differ.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.llm.words import mix, portions

SECTION, PARAGRAPH = "/", "."
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def phrase_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases of a text, and where each ends.

    A phrase ends at a line's end, or at a blank behind certain pairs of
    bytes: after four words on average, wherever in the text it stands, so
    that an edit changes the phrases it touches and no others.
    """
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ends = _SPACE[raw]
    pair = np.zeros(len(raw), np.uint32)
    pair[2:] = raw[:-2].astype(np.uint32) * 31 + raw[1:-1]
    ends &= ((pair * np.uint32(2654435761)) >> np.uint32(28)) < 4
    ends |= raw == 10
    ends[-1] = True
    at = np.flatnonzero(ends) + 1
    # Sums of bytes times powers of an odd number, shifted back to power 0, do not depend on the place in the text.
    powers, back = _powers(1 << int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    parts = sums[at]
    parts[1:] -= sums[at[:-1]]
    parts[1:] *= back[at[:-1]]
    return mix(parts), at


@lru_cache(maxsize=32)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    out = []
    for base in (int(_STEP), pow(int(_STEP), -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def fingerprint(text: str) -> str:
    """The root in 32 hexadecimal digits, then four characters a phrase, "." after a paragraph and "/" after a section."""
    data = text.encode()
    hashes, ends = phrase_hashes(data)
    codes = base64.b64encode(np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :3]).tobytes(), b"-_").decode()
    lines = [i + 1 for i, e in enumerate(ends.tolist()) if data[e - 1] == 10]
    cuts = [0, *lines, *([len(ends)] if not lines or lines[-1] < len(ends) else [])]
    root, section, tree = hashlib.blake2b(digest_size=16), hashlib.blake2b(digest_size=16), []
    for a, b in zip(cuts, cuts[1:]):
        section.update(hashlib.blake2b(data[ends[a - 1] if a else 0 : ends[b - 1] if b else 0], digest_size=16).digest())
        tree += [codes[4 * a : 4 * b], PARAGRAPH]
        if b - a == 1 and ends[b - 1] - (ends[a - 1] if a else 0) == 1 and data[ends[b - 1] - 1] == 10:  # an empty line
            root.update(section.digest())
            section = hashlib.blake2b(digest_size=16)
            tree.append(SECTION)
    root.update(section.digest())
    return root.hexdigest() + "".join(tree)


def _codes(print_: str) -> np.ndarray:
    return np.frombuffer(print_[32:].replace(PARAGRAPH, "").replace(SECTION, "").encode(), "<u4")


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _codes(a), _codes(b)
    both = np.concatenate([x, y])
    order = np.argsort(both, kind="stable")
    both, side = both[order], order >= len(x)
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.empty(0, int)
    if not len(first):
        return 0.0
    right = np.add.reduceat(side.astype(np.int64), first)
    left = np.diff(np.append(first, len(both))) - right
    return float(2 * np.minimum(left, right).sum() / len(both)) * (1 - 1e-9)


def edits(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) numbers of ``a`` that are not in ``b``; sections that are the same are not looked into."""
    if a[:32] == b[:32]:
        return []
    sections = {*b[32:].split(SECTION)}
    paragraphs = {p for s in sections for p in s.split(PARAGRAPH)}
    return [
        (i, j)
        for i, s in enumerate(a[32:].split(SECTION)) if s not in sections
        for j, p in enumerate(s.split(PARAGRAPH)) if p not in paragraphs
    ]


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``fingerprint``; a null text has that of an empty one."""
    docs = docs.drop("fingerprint")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "") for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.string())], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("fingerprint", "string"))


# ---- Neighbours: each document beside the one with the next smaller id

MOST_RANGES, ROWS_A_RANGE = 4096, 2000
LOWEST = np.iinfo(np.int64).min  # a null doc_id comes last


def _deal(bounds: np.ndarray):
    """Send each text to the range of its id; the largest of a range also to the next range, which ends with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3)
        for batch in portions(batches):
            ids = batch["doc_id"].fill_null(LOWEST).to_numpy()
            ranges = np.searchsorted(bounds, ids).clip(0, max(0, len(bounds) - 1))
            edge = np.flatnonzero(np.isin(ids, bounds) if len(bounds) else ids == LOWEST)
            rows = np.concatenate([np.arange(len(ids)), edge])
            places = np.concatenate([ranges, (ranges[edge] + 1) % max(1, len(bounds))])
            packed = pa.array([pack.compress((t.as_py() or "").encode()) for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(places.astype(np.int32)), pa.array(np.arange(len(rows)) >= len(ids)), batch["doc_id"].take(pa.array(rows)), packed.take(pa.array(rows))],
                names=["range", "guest", "doc_id", "packed"],
            )

    return run


COMPARED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    names = [c.split()[0] for c in COMPARED.split(", ")]

    def rows():
        for batch in batches:
            for place, guest, doc_id, packed in zip(*[batch[c] for c in ("range", "guest", "doc_id", "packed")]):
                yield place.as_py(), guest.as_py(), doc_id.as_py(), packed

    out = []
    for _, members in groupby(rows(), key=lambda r: r[0]):
        before = None
        for _, guest, doc_id, packed in members:
            if guest and before is None:
                continue
            text = unpack.decompress(packed.as_buffer()).decode()
            mark = fingerprint(text)
            if before:
                old_id, old, old_mark = before
                third = len(old) // 3
                edited = old[: len(old) - third] + text[:third]
                new_mark = fingerprint(edited)
                out.append((old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_mark, new_mark, likeness(old_mark, new_mark), likeness(old_mark, mark)))
            before = None if guest else (doc_id, text, mark)
            if len(out) >= 500:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=_SCHEMA)
                out = []
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=_SCHEMA)


_SCHEMA = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]]) for c in COMPARED.split(", ")])


def edited_neighbours(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each text against itself with its last third taken from the next document.

    The next document is that with the next smaller doc_id; after the smallest
    comes the largest.  Rows that share a doc_id follow each other in the order
    of their texts; a null doc_id comes last.  Texts are compressed, dealt out
    by ranges of ids and read in order, one at a time.
    """
    rows = docs.count()
    ranges = max(1, min(MOST_RANGES, rows // ROWS_A_RANGE))
    shares = [(i + 1) / ranges for i in range(ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []
    top = docs.agg(F.max("doc_id")).first()[0]
    bounds = np.unique(np.array([*bounds, *([top] if top is not None else [])], np.int64))
    dealt = docs.select("doc_id", "text").mapInArrow(_deal(bounds), "range int, guest boolean, doc_id bigint, packed binary")
    ordered = dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "packed")
    return ordered.mapInArrow(_compare, COMPARED)


def fingerprint_stability(spark, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return edited_neighbours(spark.read.parquet(f"{source_dir}/documents.parquet"))
