"""Distances of sources against plain sums over all terms."""

from collections import Counter, defaultdict

import numpy as np
from plain import SCHEMA, made_up, words

from skymart.llm import source_divergence


def plain_audit(rows, least, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = words(text, False)
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    kept = {lang: [w for w, n in h.items() if n >= least] for lang, h in holders.items()}

    def shares(count, terms):
        size = sum(count[w] for w in terms) + 2 * len(terms)
        return {w: 1 + 10**9 * (count[w] + 2) // size for w in terms}

    out, apart = [], lambda p, q: (p - q) ** 2 // (p + q)
    own = {g: shares(c, kept[g[0]]) for g, c in counts.items()}
    for (lang, source), p in own.items():
        pairs = sorted((-sum(apart(p[w], q[w]) for w in p), s.encode()) for (other, s), q in own.items() if other == lang and s != source)
        whole = shares(sum((c for g, c in counts.items() if g[0] == lang), Counter()), kept[lang])
        terms = sorted((-apart(p[w], whole[w]), w.encode()) for w in p if counts[lang, source][w] and p[w] > whole[w])[:top]
        for part, ranked in (("pair", pairs), ("term", terms)):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_audit_matches_plain_sums(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for cells in (source_divergence.CELLS, 40):  # one group of terms, then many
        monkeypatch.setattr(source_divergence, "CELLS", cells)
        assert sorted(map(tuple, source_divergence.divergence(docs, 5, 6).collect())) == plain_audit(rows, 5, 6)
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.zeros((3, 1000), np.int64)
    counts[1, 5], counts[2, 5] = 7, 7
    trees = source_divergence.CountTrees(counts)
    assert trees.roots[1] == trees.roots[2] != trees.roots[0] and max(len(left) for left, _ in trees.levels) <= 4
    p = source_divergence.shares(trees.kinds, 2000)
    assert trees.distance(0, 1, p, p) == source_divergence.distance(p[:1], p[1:])[0] and trees.distance(1, 2, p, p) == 0


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 3, 2**40])
    assert source_divergence.shares(counts, 2**41).tolist() == [1 + 10**9 * (int(c) + 2) // 2**41 for c in counts]
