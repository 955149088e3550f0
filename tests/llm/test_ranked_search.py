"""Ranked search against a plain version that scores every document for every item."""

import math
from collections import Counter

from plain import SCHEMA, made_up, words

from skymart.llm import ranked_search


def plain_ranks(rows, items, k):
    bags = [(r[0], Counter(words(r[1], True))) for r in rows]
    n, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    holders = Counter(w for _, b in bags for w in b)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n // total
            score = sum(weight(w) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in set(words(text, True)) if w in bag)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        out += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:k])]
    return out


def test_ranks_match_a_plain_search(spark, monkeypatch):
    rows = made_up() + [(None, "a-b é 99", None, None)]
    items = [(1, "a b, 99 c1"), (2, "É!"), (3, None), (4, "..."), (5, "notthere"), (None, "D"), (1, "a b, 99 c1")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    table = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(map(str, plain_ranks(rows, items[:-1], 7)))
    assert sorted(str(tuple(r)) for r in ranked_search.rank_documents(docs, table, 7).collect()) == want
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 8)  # items in several blocks
    monkeypatch.setattr(ranked_search, "PAIRS", 50)
    assert sorted(str(tuple(r)) for r in ranked_search.rank_documents(docs, table, 7).collect()) == want


def test_copies_rank_by_id_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(i, "one two" if i % 2 else "three") for i in range(300, 0, -1)], "doc_id long, text string")
    items = spark.createDataFrame([(9, "two")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.rank_documents(docs, items, 4).orderBy("rank").collect()] == [1, 3, 5, 7]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0
