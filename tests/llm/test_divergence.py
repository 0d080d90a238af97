"""Differences between sources against a plain count."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokewise.llm import source_divergence as divergence

from .documents import SCHEMA, empty_documents, odd_documents, words


def plain_divergence(rows, min_documents, top_terms=10):
    times, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        times[lang or "", source or ""].update(found)
        having[lang or ""].update(set(found))
    out = []
    for lang in {g[0] for g in times}:
        kept = [t for t, n in having[lang].items() if n >= min_documents]
        groups = {s: {t: c[t] for t in kept} for (g, s), c in times.items() if g == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}
        chance = lambda c: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: chance(c) for s, c in groups.items()}
        q = chance(whole)
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out += [(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(items, 1)]
    return sorted(out)


def check(docs, **settings):
    rows = [(r["lang"], r["source"], r["text"]) for r in docs.collect()]
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, **settings).collect())
    assert got == plain_divergence(rows, settings.get("min_documents", 10))
    return got


@pytest.mark.parametrize("group_block, term_block, most", [(32, 4096, 200_000), (2, 7, 50)])
def test_differences_equal_a_plain_count(spark, monkeypatch, group_block, term_block, most):
    monkeypatch.setattr(divergence, "GROUP_BLOCK", group_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    monkeypatch.setattr(divergence, "MOST_TERMS", most)
    rng = np.random.default_rng(3)
    vocabulary = [*words(40, 5).split(), "Ünï", "日本", "don't", "A-b"]
    rows = []
    for k in range(150):
        text = " ".join(rng.choice(vocabulary[k % 5 :], rng.integers(0, 30)))
        rows.append((k, text, ("en", "de", None)[k % 3], (None, "b", "a", "é", "c", "d", "Z")[k % 7], None))
    rows += [(900, None, "en", "silent", None), (901, "12 34", "xx", "one", None), (902, "rare", "xx", "two", None)]
    got = check(spark.createDataFrame(rows, SCHEMA), min_documents=3)
    assert {r[4] for r in got if r[0] == "xx"} == {0}


def test_odd_rows_and_no_rows(spark):
    check(odd_documents(spark), min_documents=2)
    assert divergence.source_divergence(empty_documents(spark)).count() == 0


def test_chances_are_exact_for_huge_counts():
    counts = np.array([0, 1, 10**14, 3 * 10**15])
    total = int(counts.sum())
    assert divergence.chances(counts, total, 4).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 8) for c in counts]
