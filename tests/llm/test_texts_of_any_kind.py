"""Ordinary pages and odd texts, made up for the tests, that once lost text or took for ever."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm import fingerprints, main_text, pseudonyms, token_counts
from skymart.llm.words import portions, word_hashes

STORY = "A sentence of the article, with some more words in it. " * 5
TALK = "I disagree with all of this, and I say so. " * 40


def test_optional_end_tags_lose_no_text():
    for head in ("<head><title>T</title>", "<head><meta charset=utf-8><title>T</title></head>", "<title>T</title>", ""):
        for body in ("<body>", ""):
            assert main_text.main_text(f"<html>{head}{body}<article><h1>Title</h1><p>{STORY}<p>End</article>") == f"Title\n{STORY.strip()}\nEnd"


def test_an_articles_own_header_stays():
    for title in ('<header class="entry-header"><h1>Title</h1></header>', '<div class="post-header"><h1>Title</h1></div>', '<div class="header"><h1>Title</h1></div>'):
        page = f'<body><div class="site-header"><p>Site name</p></div><article>{title}<p>{STORY}</p></article></body>'
        assert main_text.main_text(page) == f"Title\n{STORY.strip()}"
    page = f'<body><div class="page-header">Site</div><div><div class="post-header"><h1>Title</h1></div><p>{STORY}</p><p>{STORY}</p></div></body>'
    assert main_text.main_text(page).startswith("Title\n") and "Site" not in main_text.main_text(page)


def test_reader_comments_go_by_any_name():
    for name in ("user-comments", "reader-comments", "comments-section", "post_comments"):
        for page in (f'<article><p>{STORY}</p></article><div class="{name}"><p>{TALK}</p></div>',
                     f'<article><p>{STORY}</p><section class="{name}"><p>{TALK}</p></section></article>',
                     f'<div class="has-comments"><p>{STORY}</p><div id="{name}"><p>{TALK}</p></div></div>'):
            assert main_text.main_text(f"<body>{page}</body>") == STORY.strip()


@pytest.fixture(scope="module")
def encodings():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    with open(os.path.join(folder, token_counts.VOCABULARY), "rb") as f:
        ranks = f.read()
    return token_counts.load_encoding(ranks), token_counts.load_encoding(ranks, token_counts.WHOLE)


def test_tokens_of_long_blanks(encodings, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices([" ", "\n", "\t", "　", "a", "é1", "."], (9, 3, 1, 1, 1, 1, 1), k=60)) for _ in range(500)]
    want = [encodings[0].encode_ordinary(t) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_BLANK", token_counts.re.compile(token_counts.LONG_BLANK.pattern.replace("5000", "3")))
    assert [token_counts.encode(t, *encodings).tolist() for t in texts] == want
    monkeypatch.undo()
    for text in (" " * 5_000_000 + "a", "x" * 5_000_000, "\n" * 1_000_000):
        start = time.time()
        assert len(token_counts.encode(text, *encodings)) and time.time() - start < 60


def test_section_counts_match_a_plain_count(spark, encodings):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(["word", " ", "\n", "é", "1", ",", "\n\n"], k=50))) for i in range(60)] + [(90, None), (91, ""), (92, "\n"), (None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    got = {r.doc_id: (r.n_tokens, list(r.section_tokens)) for r in token_counts.count_tokens(table, path).collect()}
    for doc_id, text in rows:
        lines, at = (text or "").encode().splitlines(keepends=True), 0
        edges, counts = np.cumsum([0, *map(len, lines)]), [0] * len(lines)
        for token in encodings[0].encode_ordinary(text or ""):
            counts[max(i for i, e in enumerate(edges[:-1]) if e <= at)] += 1
            at += len(encodings[0].decode_single_token_bytes(token))
        assert got[doc_id] == (sum(counts), counts)
    assert token_counts.count_tokens(table.limit(0), path).count() == 0


def test_one_value_has_one_pseudonym_in_all_formats():
    new = lambda text: pseudonyms.pseudonymise(text, b"k")
    digits = lambda text: "".join(c for c in text if c.isdigit())
    # Made-up phone numbers from a range kept for examples.
    phones = [new(p) for p in ("+12125550100", "+1 212 555 0100", "+1 (212) 555-0100", "(212) 555-0100", "212-555-0100", "212.555.0100")]
    assert len({digits(p)[-10:] for p, _ in phones}) == 1 and all(n == 1 for _, n in phones)
    dates = [new(d)[0] for d in ("1980-02-29", "29/02/1980", "29.02.1980", "02/29/1980")]
    year, month, day = dates[0].split("-")
    assert dates[1:] == [f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{month}/{day}/{year}"]


def test_long_runs_take_no_longer_than_words():
    for text in ("a" * 5_000_000, "a.b-" * 1_000_000 + "@", "1" * 1_000_000):
        start = time.time()
        pseudonyms.pseudonymise(text, b"k")
        assert time.time() - start < 60
    assert pseudonyms.pseudonymise("x" * 1000 + " a.b@example.com", b"k")[1] == 1


def test_texts_that_differ_have_different_roots():
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))  # sums of powers cannot tell this from its mirror image
    two = one.translate(str.maketrans("ab", "ba"))
    a, b = fingerprints.fingerprint(one), fingerprints.fingerprint(two)
    assert a[:32] != b[:32] and fingerprints.fingerprint(one) == a


def test_words_of_cut_batches_are_lowered_whole():
    texts = [f"É{'é' * i} ÀB Word{i}" for i in range(60)] + [None, ""]
    for size in (100, 1 << 20):
        parts = portions(iter([pa.RecordBatch.from_pydict({"text": texts})]), size=size)
        found = np.concatenate([word_hashes(part["text"], lower=True)[0] for part in parts])
        assert found.tolist() == word_hashes(pa.array([f"É{'é' * i} Àb word{i}" for i in range(60)]))[0].tolist()
