"""Near copies by shared shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spokewise.llm import shingle_copies as copies

from .documents import documents, empty_documents, odd_documents, words


def plain_copies(rows, percent):
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[k : k + 5]) for k in range(max(len(found) - 4, 1))} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = lambda k: min((rows[j][0] for j, g in enumerate(group) if g == group[k] and rows[j][0] is not None), default=None)
    ids = [least(k) if sets[k] else rows[k][0] for k in range(len(rows))]
    return sorted(((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, ids)), key=str)


def check(docs, percent=85):
    got = sorted((tuple(r) for r in copies.near_copies(docs, percent).collect()), key=str)
    assert got == plain_copies([(r["doc_id"], r["text"]) for r in docs.collect()], percent)
    return got


@pytest.mark.parametrize("block, sent", [(1_000_000, 500_000), (500, 0)])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, sent):
    monkeypatch.setattr(copies, "SENT_CANDIDATES", sent)
    monkeypatch.setattr(copies, "BLOCK_SHINGLES", block)
    rng = random.Random(3)
    texts = []
    for seed in range(8):
        base = words(120, seed).split()
        for _ in range(12):
            edited = list(base)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(120)] = rng.choice("xyz") * 3
            texts.append(" ".join(edited))
    texts += [texts[0].upper(), "two words", "Two  words", "two words more", words(2, 9)]
    got = check(documents(spark, texts))
    assert 8 < sum(r[3] for r in got) < len(texts) - 8


def test_odd_rows_and_no_rows(spark):
    check(odd_documents(spark))
    assert copies.near_copies(empty_documents(spark)).count() == 0


def test_sketches_are_full_and_agree_as_often_as_the_sets():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    pairs = [(pool[:n], pool[n // 5 : n + n // 5]) for n in (5, 60, 2000)]
    for a, b in pairs:
        first, second = copies.sketches([np.unique(a), np.unique(b)])
        assert (first != copies.FREE).all() and (second != copies.FREE).all()
        assert np.mean(first == second) == pytest.approx(4 / 6, abs=0.12)
    assert (copies.sketches([pool[:0]]) == copies.FREE).all()
