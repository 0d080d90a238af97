"""Phrases that belong together against a plain count."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from spokewise.llm import collocations as mining

from .documents import SCHEMA, empty_documents, odd_documents, words


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, 5):
                counts.update((lang, *found[k : k + size]) for k in range(len(found) - size + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    out = []
    for (lang, *phrase), a in frequent.items():
        inside = lambda longer: any(longer[k : k + len(phrase)] == phrase for k in range(len(longer) - len(phrase) + 1))
        if any(own == lang and len(longer) > len(phrase) and inside(longer) and 100 * n >= 80 * a for (own, *longer), n in frequent.items()):
            continue
        parts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        out.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


def check(docs, min_count, top=2000):
    got = sorted(tuple(r) for r in mining.collocations(docs, min_count=min_count, top=top).collect())
    assert got == plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], min_count, top)
    return got


@pytest.mark.parametrize("sent, counted", [(5_000_000, 500_000), (0, 20)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, sent, counted):
    monkeypatch.setattr(mining, "SENT_PHRASES", sent)
    monkeypatch.setattr(mining, "MOST_COUNTED", counted)
    rng = np.random.default_rng(7)
    vocabulary = [*words(12, 5).split(), "Grand Central Terminal station", "de facto", "ÉTÉ", "a\tb", "x.", "y,\r\nz", "no no no no no"]
    texts = [" ".join(rng.choice(vocabulary, 40)) for _ in range(60)]
    rows = [(k, text, ("en", None, "fr")[k % 3], None, None) for k, text in enumerate(texts)]
    assert {len(r[2].split()) for r in check(spark.createDataFrame(rows, SCHEMA), min_count=6, top=40)} >= {2, 4}


def test_odd_rows_and_no_rows(spark):
    assert check(odd_documents(spark), min_count=3)
    assert mining.collocations(empty_documents(spark)).count() == 0


def test_frequent_phrases_reach_the_driver_without_an_object_for_each(spark):
    frequent = spark.range(300_000).withColumnRenamed("id", "phrase")
    relation = spark.createDataFrame([([1, 2, 3], [5, -5, 299_999])], mining.RELATION)
    tracemalloc.start()
    try:
        found = mining._semi_join(relation, mining._entries, frequent)
        assert tracemalloc.get_traced_memory()[1] < 40 * 300_000
    finally:
        tracemalloc.stop()
    assert [tuple(r) for r in found.collect()] == [([1, 3], [5, 299_999])]
