"""Token files against the tokenizer itself, and round trips of the coder."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from plain import SCHEMA, made_up, prose
from tokenizers import Tokenizer

from skymart.llm import token_files
from skymart.llm.range_coder import BLOCK_IDS, decode, encode, first_slots


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, token_files.VOCABULARY)


def test_blocks_of_any_kind_come_back():
    rng = np.random.default_rng(1)
    text = rng.zipf(1.3, BLOCK_IDS) % 50_000
    rows = np.stack([text, np.zeros(BLOCK_IDS), rng.permutation(50_000)[:BLOCK_IDS], np.arange(BLOCK_IDS) % 3, np.tile(text[:500], 9)[:BLOCK_IDS]])
    slots, _ = first_slots(rows.astype(np.uint16))
    codes = encode(slots)
    assert (decode(codes, BLOCK_IDS) == slots).all()
    assert (decode(codes[2:3], 100) == slots[2:3, :100]).all()  # blocks do not need each other
    assert len(codes[1]) < 200 and len(codes[0]) < 1.5 * BLOCK_IDS


def test_segments_tell_damage():
    ids, counts = np.arange(10_000, dtype=np.uint32) * 9, np.array([0, 9_999, 1])
    data = token_files.pack(pa.array([None, 5, 5], pa.int64()), counts, ids)
    ((names, sizes, back),) = token_files.unpack(io.BytesIO(data))
    assert names.to_pylist() == [None, 5, 5] and (sizes == counts).all() and (back == ids).all()
    for at in (len(data) // 2, len(data) - 2000):
        with pytest.raises(ValueError):
            list(token_files.unpack(io.BytesIO(data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :])))
    with pytest.raises(ValueError):
        list(token_files.unpack(io.BytesIO(data[:-1])))


def test_pieces_give_the_ids_of_whole_texts(vocabulary):
    rng = random.Random(2)
    with open(vocabulary, encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read())
    odd = ["".join(rng.choices(" \t\n\r 　 \x1c\x85a1.'sßに", k=30)) for _ in range(2000)]
    texts = [None, "", " ", "it's  5\n\n km", "a <|endoftext|> b", *odd]
    ids, counts = encoder.encode(pa.array(texts)[1:])
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts[1:]]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_files_hold_all_documents_in_order(spark, scratch, vocabulary):
    rows = made_up() + [(None, "no id", None, None), (2000, "same id", "en", "s1")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    files = token_files.write_token_files(docs, scratch, vocabulary)
    got = sorted(token_files.read_token_files(files, scratch).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (doc_id, start, len(ids), zlib.crc32(ids), ids.tobytes())
        start += len(ids)
    none = token_files.write_token_files(docs.limit(0), scratch, vocabulary)
    assert token_files.read_token_files(none, scratch).count() == 0


def test_a_text_without_blanks_and_one_of_blanks(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read())
    ids, counts = encoder.encode(pa.array([prose(random.Random(1), 100_000).replace(" ", ""), " " * 500_000 + "a"]))
    assert counts[1] == 500_001 and counts.sum() == len(ids)
