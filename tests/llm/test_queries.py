"""The digest columns of the whole-table queries against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from tokenizers import Tokenizer

from spokewise.llm import queries

from .documents import documents, words
from .test_copies import plain_fingerprint, plain_groups, plain_removal
from .test_rules import plain_identifiers

SHARED = words(30, 500)
TEXTS = [
    None, "", "one two", f"{words(40, 1)} {SHARED}", f"{words(40, 2)} {SHARED} me@example.org +49 30 1234567", words(300, 3), words(300, 3) + " end",
    "Licensed under CC BY. ALL RIGHTS RESERVED", "ÉTÉ 日本 😀 " * 9, "1.2.3.4 and 4111 1111 1111 1111\n" * 3, words(25, 4), words(25, 5), words(25, 6),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 0, k % 2) for k in range(len(TEXTS))], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df) -> dict:
    rows = {r["doc_id"]: r for r in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS))) and df.count() == len(TEXTS)
    return rows


def test_bpe_digests(spark, folder):
    library = Tokenizer.from_file(queries.vocabulary_path())
    for k, r in by_id(queries.bpe_round_trip(spark, folder)).items():
        ids = library.encode(TEXTS[k] or "", add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_simhash_and_passage_digests(spark, folder):
    fingerprints = [(k, plain_fingerprint(t or "")) for k, t in enumerate(TEXTS)]
    groups = plain_groups(fingerprints, 3)
    found = by_id(queries.simhash_groups(spark, folder))
    assert all(tuple(found[k])[1:] == (f"{fp:016x}", groups[fp]) for k, fp in fingerprints)
    kept = by_id(queries.repeated_passages(spark, folder))
    assert [tuple(kept[r[0]]) for r in plain_removal([(k, t or "") for k, t in enumerate(TEXTS)], 20)] == [(i, n, gone, sha(text)) for i, n, gone, text in plain_removal([(k, t or "") for k, t in enumerate(TEXTS)], 20)]


def test_fingerprints_of_edited_texts(spark, folder):
    rows = by_id(queries.document_fingerprints(spark, folder))
    for k, r in rows.items():
        text, after = TEXTS[k] or "", TEXTS[k - 1] or ""  # descending; after the first comes the last
        changed = len(text) // 3
        edited = text[: len(text) - changed] + after[:changed]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha(edited))
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert rows[6]["near_next"] > 0.9 and rows[5]["near_edited"] > 0.4 and rows[5]["near_next"] == 0


def test_personal_data_digests(spark, folder):
    kinds = ("email", "ip", "card", "phone")
    for k, r in by_id(queries.personal_data_spans(spark, folder)).items():
        spans = plain_identifiers(TEXTS[k] or "")
        joined = ",".join(f"{kinds[kind]}:{start}:{end}" for kind, start, end in spans)
        assert (r["base_sha256"], r["spans"]) == (sha(joined), joined)
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[0] == n for s in spans) for n in range(4)]


def test_mix_is_the_same_in_every_session(spark, folder):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    taken = []
    for n in ("3", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        taken.append({k: tuple(r) for k, r in by_id(queries.source_mix(spark, folder)).items()})
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert taken[0] == taken[1]
    assert all(r[1] == len((TEXTS[k] or "").encode().split()) and r[4] <= 2 * r[1] for k, r in taken[0].items())


def test_licenses_and_held_out_documents(spark, folder):
    found = by_id(queries.license_scan(spark, folder))
    for k, r in found.items():
        seen = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[k] or "").lower())
        places = [at for phrase in ("cc by", "general public license", "all rights reserved") for at in range(len(seen)) if " ".join(seen[at : at + len(phrase.split())]) == phrase]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(seen), len(places), min(places, default=None), max(places, default=None))
    assert found[7]["base_labels"] == "cc-by,reserved"
    scores = by_id(queries.toxicity_scores(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 0) and r["predicted"] == int(r["score"] >= 0.5) for k, r in scores.items())
    assert {k: r["n_words"] for k, r in by_id(queries.line_quality(spark, folder)).items()} == {k: len((t or "").encode().split()) for k, t in enumerate(TEXTS)}
