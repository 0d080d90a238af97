"""Near copies, repeated passages and sketches against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from spokewise.llm import repeated_passages, simhash, sketches
from spokewise.operators.components import connected_components

from .documents import documents, empty_documents, odd_documents, words


def plain_fingerprint(text: str) -> int:
    found = text.encode().lower().split()
    shingles = [b" ".join(found[k : k + 3]) for k in range(len(found) - 2)] or [b" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int | None, int]], distance: int) -> dict[int, int | None]:
    """The smallest id reachable from each fingerprint, by comparing all of them."""
    groups = {fp: {fp} for _, fp in rows}
    for a in list(groups):
        for b in list(groups):
            if groups[a] is not groups[b] and (a ^ b).bit_count() <= distance:
                both = groups[a] | groups[b]
                groups |= {fp: both for fp in both}
    return {fp: min((i for i, f in rows if f in group and i is not None), default=None) for fp, group in groups.items()}


def check_near_copies(docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"] or "")) for r in docs.collect()]
    expected = plain_groups(rows, 3)
    got = [(r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in simhash.near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, fp, expected[fp]) for i, fp in rows), key=str)
    return expected


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for seed in range(12):
        base = words(150, seed).split()
        for _ in range(8):
            edited = list(base)
            edited[rng.randrange(150)] = "changed"
            texts.append(" ".join(edited))
    assert len(set(check_near_copies(documents(spark, texts)).values())) < len(texts)


def test_near_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    groups = check_near_copies(docs)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_unrelated_texts_stay_without_or_with_equal_ids(spark):
    texts = {words(60, k): doc_id for k, doc_id in enumerate([None, None, None, 7, 7])}
    copies = [*((doc_id, text) for text, doc_id in texts.items()), (None, words(60, 0)), (9, words(60, 3))]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    assert sorted(map(str, simhash.drop_near_copies(docs).collect())) == sorted(str(r) for r in docs.limit(5).collect())


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = random.Random(5)
    chain = [0]
    for _ in range(60):
        chain.append(chain[-1] ^ 1 << rng.randrange(20) ^ 1 << rng.randrange(20))
    values = sorted({*chain, *(rng.getrandbits(63) for _ in range(40))})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = plain_groups([(v, v) for v in values], 3)
    assert {v: found.get(v, v) for v in values} == expected


@pytest.mark.parametrize("n,distance", [(1_000, 3), (10**9, 3), (10**6, 7)])
def test_thresholds_leave_no_gap(n, distance):
    import numpy as np

    share = np.full(64, n / 2)
    both = np.full((64, 64), n / 4) + np.diag(share - n / 4)
    plan = simhash.plan_partitions(n, both, distance)
    assert sum(p.threshold + 1 for p in plan) == distance + 1
    assert sum(p.mask for p in plan) < 2**64  # no bit in two partitions


def plain_removal(rows, window, order=lambda text: 0):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, order(r[1]) if r[0] is None else r[0], r[1])):
        found = text.encode().split()
        gone = [False] * len(found)
        for k in range(len(found) - window + 1):
            key = tuple(found[k : k + window])
            if key in seen:
                gone[k : k + window] = [True] * window
            seen.add(key)
        out.append((i, len(found), sum(gone), b" ".join(w for w, g in zip(found, gone) if not g).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_chars", [200, 8_000_000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(repeated_passages, "SHARD_CHARS", shard_chars)
    passage, other = words(30, 1), words(25, 2)
    texts = [words(12, k) + " " + (passage if k % 3 else other) + " " + words(9, k + 50) for k in range(12)]
    texts += [None, "", "a " * 60, "b a " * 40, passage[:-1], other + " " + other]
    docs = documents(spark, texts)
    got = sorted((tuple(r) for r in repeated_passages.remove_repeats(docs).collect()), key=str)
    assert got == plain_removal([(r["doc_id"], r["text"] or "") for r in docs.collect()], 20)


def test_repeated_passages_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = sorted((tuple(r) for r in repeated_passages.remove_repeats(docs).collect()), key=str)
    assert got == plain_removal([(r["doc_id"], r["text"] or "") for r in docs.collect()], 20)


def test_documents_without_id_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_CHARS", 20_000)
    passage = words(30, 1)
    docs = spark.createDataFrame([(None, f"{words(8, k)} {passage if k % 50 == 0 else ''} {words(4, k + 5000)}") for k in range(1000)] + [(4, passage)], "doc_id long, text string")
    place = {r["text"]: r["place"] for r in docs.select("text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("place")).collect()}
    got = sorted((tuple(r) for r in repeated_passages.remove_repeats(docs).collect()), key=str)
    assert got == plain_removal([(r["doc_id"], r["text"]) for r in docs.collect()], 20, place.__getitem__)
    tasks = repeated_passages.dealt(docs)[0].where("doc_id is null").groupBy("shard").count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 500


def test_next_rows_without_id_are_spread_over_tasks(spark):
    docs = spark.createDataFrame([(None, f"text {k}") for k in range(1000)], "doc_id long, text string")
    following = {r["text"]: r["next_text"] for r in sketches.with_next(docs, "doc_id", ["text"]).collect()}
    at, seen = "text 0", set()
    while at not in seen:
        seen.add(at)
        at = following[at]
    assert len(seen) == 1000  # one ring through all rows


def test_sketch_keeps_all_hashes_below_the_fraction(spark):
    text = words(300, 4)
    shingles = [" ".join(text.split()[k : k + 5]) for k in range(296)]
    docs = documents(spark, [text, text.upper(), "two words", "", None])
    all_hashes, sketched = docs.select(sketches.sketch(F.col("text"), 1 - 2**-50), sketches.sketch(F.col("text"))).first()
    assert len(all_hashes) == len(set(shingles))
    assert sketched == [h for h in all_hashes if h < -(2**63) + 2**62]
    rows = [r["sketch"] for r in sketches.sketch_documents(docs).collect()]
    assert rows[0] == rows[1] and len(rows[2]) == 1 and rows[3] == rows[4] == []


def test_merged_sketches_estimate_containment(spark):
    part, whole = words(400, 6), words(400, 6) + " " + words(6000, 7)
    row = spark.createDataFrame([(part, words(6000, 7), whole)], "a string, b string, whole string")
    a, b, all_of = (sketches.sketch(F.col(c)) for c in row.columns)
    inside, apart, joined = row.select(sketches.containment(a, all_of), sketches.containment(a, b), sketches.containment(sketches.merged(a, b), all_of)).first()
    assert inside == 1 and apart < 0.1 and joined == 1


def test_next_row_in_descending_order(spark):
    ids = [None, 3, 900, 17, 18, 19, -4, 10**12]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    following = {r["doc_id"]: r["next_text"] for r in sketches.with_next(docs, "doc_id", ["text"]).collect()}
    order = sorted((i for i in ids if i is not None), reverse=True) + [None]
    assert following == {a: f"text {b}" for a, b in zip(order, order[1:] + order[:1])}


def test_no_rows(spark):
    docs = empty_documents(spark)
    assert simhash.near_copies(docs).count() == simhash.drop_near_copies(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert sketches.with_next(sketches.sketch_documents(docs), "doc_id", ["text"]).count() == 0
