"""Token ids of a corpus in compressed binary files, in ascending order of doc_id.

A file is a row of segments.  Each holds whole documents and can be read alone:

    5 numbers of 4 bytes: mark, documents, blocks, bytes of an id (2 or 4), bytes that follow
    the documents' ids (8 bytes each, the first bit of a byte per document tells a missing one), their numbers of tokens (8 bytes each)
    per block, 4 bytes each: ids, different ids, bytes of code, CRC-32 of the ids
    per block: its different ids in order of appearance, then its code (see ``range_coder``)

All numbers are little-endian.  Blocks share nothing, and a damaged one is told
by its checksum.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skymart.llm.range_coder import BLOCK_IDS, decode, encode, first_slots
from skymart.llm.shared_files import open_folder
from skymart.llm.stored import store
from skymart.llm.words import portions
from skymart.session import new_workspace

VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = 0
MARK = 0x31534449
HEAD = "<5I"
LANES = 2048  # blocks coded side by side
SEGMENT_BYTES = 12 << 20  # of text
KNOWN_PIECES = 2_000_000


class TextEncoder:
    """Ids of many texts by a byte-level vocabulary, each different word encoded once.

    Such a vocabulary never joins a blank and the letter, digit or mark after it
    to what stands before them.  So texts are cut before those blanks; the
    pieces' ids in a row are the text's ids.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer, self.known = Tokenizer.from_str(vocabulary), {}

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All pieces of ``texts``, and where each text begins among them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2] or b""
        part = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        after = part[1:]
        # Beyond ASCII, white space begins with one of these four bytes.
        cut = (part[:-1] == 32) & (after > 32) & (after != 0xC2) & (after != 0xE1) & (after != 0xE2) & (after != 0xE3)
        marked = np.zeros(len(part) + 1, bool)
        marked[: len(cut)], marked[edges] = cut, True
        marks = np.flatnonzero(marked)
        found = pa.LargeStringArray.from_buffers(len(marks) - 1, pa.py_buffer(marks), pa.py_buffer(part))
        return found.dictionary_encode(), np.searchsorted(marks, edges)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by END_OF_TEXT, and the number of ids of each text."""
        pieces, starts = self.pieces(texts)
        words = pieces.dictionary.to_pylist()
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, (e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        ids = [*map(self.known.__getitem__, words), [END_OF_TEXT]]
        edges = np.cumsum([0, *map(len, ids)])
        pool = pa.LargeListArray.from_arrays(edges, np.fromiter(chain.from_iterable(ids), np.uint32, edges[-1]))
        order = np.insert(pieces.indices.to_numpy(), starts[1:], len(words))  # an end after each text
        ends = starts + np.arange(len(starts))
        sizes = np.concatenate([[0], np.cumsum(np.diff(edges).take(order))])
        return pool.take(pa.array(order)).flatten().to_numpy(), np.diff(sizes[ends])


def pack(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment; ``ids`` holds the documents' ids one after the other, ``counts`` how many each has."""
    kind = "<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4"
    heads, bodies = [], []
    for at in range(0, len(ids), LANES * BLOCK_IDS):
        part = ids[at : at + LANES * BLOCK_IDS]
        steps = min(len(part), BLOCK_IDS)
        lanes = -(-len(part) // steps)
        rows = np.concatenate([part, np.full(lanes * steps - len(part), part[-1])]).astype(kind).reshape(lanes, steps)
        slots, fresh = first_slots(rows)
        for k, code in enumerate(encode(slots)):
            own = part[k * steps : (k + 1) * steps]
            names = rows[k, fresh[k]]
            heads.append((len(own), len(names), len(code), zlib.crc32(own.astype("<u4"))))
            bodies += [names.tobytes(), code]
    missing = np.packbits(doc_ids.is_null().to_numpy(zero_copy_only=False))
    index = doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes() + missing.tobytes() + counts.astype("<i8").tobytes()
    body = b"".join([index, np.array(heads, "<u4").tobytes(), *bodies])
    return struct.pack(HEAD, MARK, len(doc_ids), len(heads), int(kind[-1]), len(body)) + body


def unpack(stream: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The segments of a file as they were given to ``pack``; a damaged one raises an error."""
    while head := stream.read(struct.calcsize(HEAD)):
        mark, docs, blocks, width, size = struct.unpack(HEAD, head)
        body = stream.read(size)
        if mark != MARK or len(body) != size:
            raise ValueError("not a whole segment of token ids")
        flags = -(-docs // 8)
        missing = np.unpackbits(np.frombuffer(body, np.uint8, flags, 8 * docs), count=docs).astype(bool)
        doc_ids = pa.array(np.frombuffer(body, "<i8", docs), mask=missing)
        counts = np.frombuffer(body, "<i8", docs, 8 * docs + flags)
        at = 16 * docs + flags
        heads = np.frombuffer(body, "<u4", 4 * blocks, at).reshape(blocks, 4).astype(np.int64)
        ends = at + 16 * blocks + np.cumsum(heads[:, 1] * width + heads[:, 2])
        ids = [np.empty(0, np.uint32)]
        for a in range(0, blocks, LANES):
            some = range(a, min(a + LANES, blocks))
            slots = decode([body[ends[k] - heads[k, 2] : ends[k]] for k in some], int(heads[a : a + LANES, 0].max()))
            for k, row in zip(some, slots):
                n, different, code, check = heads[k]
                own = np.frombuffer(body, f"<u{width}", different, ends[k] - code - different * width)
                ids.append(own.take(row[:n], mode="clip").astype("<u4"))
                if zlib.crc32(ids[-1]) != check:
                    raise ValueError("a block of token ids does not match its checksum")
        yield doc_ids, counts, np.concatenate(ids)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write the ids of all texts of ``docs`` (doc_id, text) to files in ``folder`` and return (path, part, ids).

    Files in order of ``part`` hold the documents in ascending order of
    doc_id, those without one first, equal ones by text.  A null text is
    empty: it has the closing id alone.  ``vocabulary`` is the path of a
    tokenizer file on the driver; ``folder`` must be reachable by every
    executor.  A repeated task writes new files; only finished ones are named.
    """
    with open(vocabulary, encoding="utf-8") as f:
        rules = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, path, written = TextEncoder(rules), None, "", 0
        for batch in portions(batches, size=SEGMENT_BYTES):
            if out is None:
                system, root = open_folder(folder)
                system.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}.ids"
                out = system.open_output_stream(path, compression=None)
            ids, counts = encoder.encode(batch["text"])
            out.write(pack(batch["doc_id"].cast(pa.int64()), counts, ids))
            written += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "ids": pa.array([written], pa.int64())}
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store(ordered.mapInArrow(run, "path string, part int, ids bigint"), "token-file-names")


def read_token_files(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Per document of ``files``: doc_id, start, n_tokens, ids_crc32 and, if wanted, its ids as 4-byte numbers.

    ``start`` counts the ids of all documents before it.  Each file is read by one task.
    """
    # One row per file: their order is that of the whole corpus.
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    named = files.select("path", before.alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with system.open_input_stream(path, compression=None) as stream:
                    for doc_ids, counts, ids in unpack(stream):
                        edges = np.concatenate([[0], np.cumsum(counts)])
                        own = [ids[a:b] for a, b in zip(edges, edges[1:])]
                        columns = {"doc_id": doc_ids, "start": start + edges[:-1], "n_tokens": counts,
                                   "ids_crc32": pa.array(map(zlib.crc32, own), pa.int64())}
                        if with_ids:
                            columns["ids"] = pa.array([x.tobytes() for x in own], pa.binary())
                        yield pa.RecordBatch.from_pydict(columns)
                        start += len(ids)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids binary" if with_ids else "")
    return named.repartition(max(1, files.count()), "path").mapInArrow(run, schema)


def document_token_files(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token ids and read back: place, number and checksum of each one's ids."""
    folder = new_workspace(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    files = write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), folder, path)
    return read_token_files(files, folder, with_ids=False)
