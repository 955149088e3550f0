"""Text operations against plain versions, on small texts made up for the tests."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

import corpus_pipeline
from skymart.llm import decontaminate, fingerprints, main_text, mixture, pseudonyms, repeated_text, similarity_join, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(n=70):
    """Random prose with copies, edited copies, shared passages, null and empty texts, ties and a repeated row."""
    rng = random.Random(5)
    prose = lambda k: " ".join(rng.choice("abcdefghijklmnopqrst") + rng.choice("aeiou") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(k))
    passage, texts = prose(30), [None, "", "  \n ", "one", "One", "a b c d", "x " * 3000, "x " * 3000]
    while len(texts) < n:
        text = prose(rng.choice([6, 40, 200]))
        texts += [text, text.upper(), text + " end", text[: len(text) // 2] + " " + passage]
    rows = [(i * 3 % 1009, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, texts[10], None, None, None)], passage


@pytest.fixture(scope="module")
def docs(spark):
    rows, _ = made_up()
    return spark.createDataFrame(rows, DOCS)


def test_benchmark_passages_match_a_plain_search(spark, docs):
    rows, passage = made_up()
    items = [(1, passage), (10, "Only, four WORDS here"), (2, ""), (3, None), (1, passage)]
    rows = [*rows, (5000, "so only four words here it is; only four words here", "en", "s", 0)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(i, tuple(w[k : k + 10])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))}
    want = []
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for i, g in windows:
            for k in range(len(w) - len(g) + 1):
                if tuple(w[k : k + len(g)]) == g:
                    hit |= {*range(k, k + len(g))}
                    found.add(str(i))
        want.append((doc_id, len(w), len(hit), sorted(found)))
    table, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(table, benchmark).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and any(r[2] for r in want)
    cut = decontaminate.cut_passages(table, benchmark)
    assert not decontaminate.find_passages(cut, benchmark).where("n_hit > 0").count()


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    low = lambda g: min(r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None)
    want = [(r.doc_id, len(s), low(g)) for r, s, g in zip(rows, sets, group)]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_short_texts_of_frequent_shingles_meet(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(30))
    line = "all rights reserved by the owners of this page"
    short = [(1, line.rpartition(" ")[0]), (2, line), (3, line.partition(" ")[2])]
    rows = short + [(i, f"{prose()} {line} {prose()}") for i in range(10, 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in similarity_join.near_duplicates(table).collect()}
    assert got == {i: 1 if i < 4 else i for i, _ in rows}


def test_copies_among_long_texts_go(spark):
    # Made up: twelve texts of 1 MB in one batch, six of them copies in small letters.
    text = "concat(repeat('É', id % 6), if(id < 6, ' WORD', ' word'), id % 6, repeat(' x', 500000))"
    docs = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", f"{text} AS text")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id").collect()) == list(range(6))


@pytest.mark.parametrize("group_suffixes", [repeated_text.GROUP_SUFFIXES, 40, 2])
def test_repeated_passages_match_a_plain_search(docs, group_suffixes):
    """Small groups make prefixes long, up to whole windows that are too frequent for one group."""
    rows = docs.collect()
    order = lambda r: 2**63 if r.doc_id is None else r.doc_id
    words, low = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows], {}
    for r, w in zip(rows, words):
        for i in range(len(w) - 12):
            low[tuple(w[i : i + 13])] = min(order(r), low.get(tuple(w[i : i + 13]), 2**64))
    want = []
    for r, w in zip(rows, words):
        gone = {k for i in range(len(w) - 12) if low[tuple(w[i : i + 13])] < order(r) for k in range(i, i + 13)}
        want.append((r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [tuple(r) for r in repeated_text.without_repeats(docs, group_suffixes).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and any(r[2] for r in want)


def test_fingerprints_of_neighbours(docs):
    rows = sorted(docs.dropDuplicates(["doc_id"]).collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id, reverse=True)
    want = {}
    for r, after in zip(rows, rows[1:] + rows[:1]):
        text, k = r.text or "", len(r.text or "") // 3
        want[r.doc_id] = hashlib.sha256((text[: len(text) - k] + (after.text or "")[:k]).encode()).hexdigest()
    table = docs.sparkSession.createDataFrame(rows, DOCS)
    assert {r.doc_id: r.edited_sha256 for r in fingerprints.edited_neighbours(table).collect()} == want
    a, b = ("first words of a text\nand more\n\nlast part", "first words of a text\nand other\n\nlast part")
    assert fingerprints.edits(fingerprints.fingerprint(a), fingerprints.fingerprint(b)) == [(0, 1)]


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a", "<p>é</p>"), (1, "http://b c", "<p>é</p>"), (2, None, None), (5, "u", ""), (None, "v", "x" * 300_000)]
    names = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    got = {r.page_id: r for r in warc.read_archives(names, scratch).collect()}
    assert len(got) == 5 and got[3].refers_to == 1 and got[5].refers_to == 2 and got[1].record_type == "response"
    assert got[3].payload_bytes == len("<p>é</p>".encode()) and bytes(got[None].payload) == b"x" * 300_000
    with pytest.raises(ValueError):
        warc.parse(warc.record(1, "u", b"abc", None, "d").replace(b"abc", b"abd"))


def test_pseudonyms_keep_format_and_links():
    # Card, account and phone numbers below are public examples or made up.
    text, key = "card 4111 1111 1111 1111, born 1980-02-29, +1 (212) 555-0100, a.b1@example.com, order 4111111111111112", b"k"
    new, count = pseudonyms.pseudonymise(text, key)
    card, day = re.search(r"card ([\d ]{19})", new)[1], re.search(r"born (\d{4}-\d\d-\d\d)", new)[1]
    assert count == 4 and pseudonyms.luhn(card) and day != "1980-02-29" and new.endswith("4111111111111112")
    assert card in pseudonyms.pseudonymise("again 4111 1111 1111 1111.", key)[0]
    assert len({tuple(pseudonyms.feistel([a, b], [7, 5], key, "t")) for a in range(7) for b in range(5)}) == 35


def test_spaced_account_numbers_are_found_whole(spark):
    # Public example numbers; the words around them are made up.
    accounts = ["GB29 NWBK 6016 1331 9268 19", "NL91 ABNA 0417 1643 00", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"]
    for account in accounts:
        for text in ("{}", "pay {} now", "NO12 {} EUR", "{} PAID FROM BANK", "{} 4111 1111 1111 1111"):
            new, count = pseudonyms.pseudonymise(text.format(account), b"k")
            before, after = text.split("{}")
            found = new[len(before) : len(before) + len(account)]
            assert count == 1 + ("4111" in after) and found != account and pseudonyms.iban(found) and found[:2] == account[:2]
            assert new.startswith(before) and ("4111" in after or new.endswith(after))
    assert pseudonyms.pseudonymise("MP40 GUNS WERE 4111 1111 1111 1111", b"k")[1] == 1
    rows = spark.createDataFrame([("4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1",), ("a 1 b",)], "text string")
    assert [r.n_replaced for r in pseudonyms.with_pseudonyms(rows, "k").collect()] == [1, 0]


def test_main_text_and_tokens():
    page = """<body><nav><a href=x>Menu</a></nav><div class="comments"><p>No!</p></div><article><h1>Title</h1><p>One &amp; <b>two</b>
      <p>three<script>var a="</p>"</script></article><footer>c</footer>"""
    assert main_text.main_text(page) == "Title\nOne & two\nthree" and main_text.main_text("") == ""


def test_names_of_wrappers_do_not_hide_the_article():
    text = "A sentence of the article, with some more words in it. " * 5
    side = '<div class="sidebar"><p>Other things</p></div><div id="comments"><p>' + "I disagree with all of this. " * 40 + "</p></div>"
    for name in ("container has-sidebar", "page-header-fixed", "social-share related"):
        for inner in (f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>", f"<main><p>{text}</p></main>"):
            page = f'<body><div class="{name}">{inner}{side}</div><p>Imprint</p></body>'
            assert main_text.main_text(page).split("\n")[0] == text.strip()
            assert "Other" not in main_text.main_text(page) and "disagree" not in main_text.main_text(page)
    assert main_text.main_text('<div class="ad">Much longer than the article</div><article><p>Short</p></article>') == "Short"


def test_toxic_words_are_learned_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)]
        bad = i % 6 == 0
        rows.append((i, " ".join(words + (["zorgel" + rng.choice("aeiou"), "stupid"] if bad else [])), int(bad)))  # made-up insults
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(table.withColumn("toxicity", table.doc_id), toxicity.learnable(table)).where(toxicity._held_out())
    assert scored.where("(toxicity >= 0.3) = (toxic = 1)").count() >= 0.95 * scored.count()


def test_words_joined_by_marks_are_all_scored():
    # Made-up insults.
    texts = pa.array(["espèce d'imbécile", "you/idiot", "you.are.an.IDIOT", "12idiots", "fine", None])
    assert [f.tolist() for f in toxicity.present(texts, {"imbécile": 0, "idiot": 1})] == [[0], [1], [1], [1], [], []]


def test_mixture_meets_its_weights(spark):
    rows = [(i, "w " * 20, "en", "big" if i % 10 else "small", 40) for i in range(4000)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, DOCS), max_passes=3.0).groupBy("source").count().collect()
    weights = mixture.mixing_weights([75_600, 8_400], 84_000, max_passes=3.0)
    for r in mixed:
        assert r["count"] == pytest.approx(4000 * weights[r.source == "small"], rel=0.08)
    assert weights[1] * 84_000 / 8_400 <= 3.001


def test_words_of_lists_and_tables_count(spark):
    rows = spark.createDataFrame([("a\nb\tc  d\r\n",), ("one two",), (" \n",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(mixture.n_tokens(rows.text)).collect()] == [4, 2, 0, 0, 0]


def test_stages_keep_columns_and_take_empty_tables(spark, docs, scratch):
    spark.createDataFrame([(3, 0), (6, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "not in any text")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clash = docs.selectExpr("*", "1 AS text_key", "2 AS spans", "3 AS toxicity", "4 AS n_replaced", "5 AS takes", "6 AS node")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, clash, scratch).columns[: len(clash.columns)] == clash.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
    assert fingerprints.edited_neighbours(docs.limit(0)).count() == repeated_text.without_repeats(docs.limit(0)).count() == 0
