"""Tokens of each section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than the model
will see.  So the whole text is encoded once, and every token is attributed by
its place: it belongs to the section that holds its first character.  The
sections' counts sum to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from skymart.llm.words import portions

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE = "(?s:.+)"
# The encoder's pattern fails on very long white space.  All of it but the last character is one piece, which needs no pattern.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
VOCABULARY = "byte_bpe_50k.tiktoken"


def load_encoding(data: bytes, pattern: str = PIECES) -> tiktoken.Encoding:
    """A byte-level encoding from the lines of a rank file; ``pattern`` cuts texts into the pieces that are encoded."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, encoding: tiktoken.Encoding, pieces: tiktoken.Encoding) -> np.ndarray:
    """The tokens of a text of any kind; ``pieces`` is the encoding without a pattern (``WHOLE``)."""
    parts, at = [np.empty(0, np.uint32)], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))  # the last one may belong to the word behind it
        parts += [encoding.encode_to_numpy(text[at : blank.start()], disallowed_special=()),
                  pieces.encode_to_numpy(text[blank.start() : end], disallowed_special=())]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def token_sizes(encoding: tiktoken.Encoding) -> np.ndarray:
    """Bytes of each token."""
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)


def section_tokens(tokens: np.ndarray, sizes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of ``tokens`` that start in each section of the encoded text; ``edges`` are the sections' first bytes, from 0 on."""
    lengths = sizes[tokens]
    starts = np.cumsum(lengths) - lengths
    return np.bincount(np.searchsorted(edges, starts, "right") - 1, minlength=len(edges))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, and section_tokens, the tokens of each line of the text.

    A line ends with its line break.  Null and empty texts have no tokens and
    no lines.  ``vocabulary`` is the path of a rank file on the driver.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pieces = load_encoding(ranks), load_encoding(ranks, WHOLE)
        sizes = token_sizes(encoding)
        for batch in portions(batches):
            counts = []
            for text in batch["text"].to_pylist():
                if not text:
                    counts.append(np.empty(0, np.int64))
                    continue
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1])
                counts.append(section_tokens(encode(text, encoding, pieces), sizes, edges))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([int(c.sum()) for c in counts], pa.int64()), pa.array([c.tolist() for c in counts], pa.list_(pa.int64()))],
                names=["doc_id", "n_tokens", "section_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, section_tokens array<bigint>")


def document_tokens(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), os.path.join(folder, VOCABULARY))
