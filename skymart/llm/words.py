"""Words and word windows of many texts at once, as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def portions(batches: Iterator[pa.RecordBatch], column: str | int = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text at most, or a single longer text."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows] if len(part) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in one array, and where each text begins in it.

    Words are parted by the ASCII white space characters; null has no words.
    With ``lower``, A-Z count as a-z.  The second array has one more entry
    than there are texts.
    """
    words, starts = _split(texts.cast(pa.large_string()).fill_null(""))
    # Words are lowered, not texts: on a cut of a batch, ascii_lower mixes up the bytes of its texts.
    different = pc.ascii_lower(words.dictionary) if lower else words.dictionary
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, different.to_pylist()), np.uint64, len(different))
    return (hashes[words.indices.to_numpy()] if len(words) else hashes), starts


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and where each text begins among them."""
    texts = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return words, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def term_bytes(digits: bool) -> bytes:
    """What each byte of a text becomes before its terms are read: A-Z turn to a-z, ASCII characters that no term has to blanks."""
    keep = b"abcdefghijklmnopqrstuvwxyz" + (b"0123456789" if digits else b"")
    return bytes(b if b > 127 or b in keep else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(texts: pa.Array, table: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts by ``table`` (see ``term_bytes``), and where each text begins among them; null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[edges[0] : edges[-1]].tobytes().translate(table)
    return _split(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(edges - edges[0]), pa.py_buffer(data)))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; the windows that cross from one text into the next are for the caller to skip."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:size].copy()
    for k in range(1, n):
        total *= _STEP
        total += hashes[k : k + size]
    return mix(total)
