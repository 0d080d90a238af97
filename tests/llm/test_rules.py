"""Line rules, personal data, licenses, toxicity and mixing on small rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import license_scan, line_rules, mixing, personal_data, simhash, toxicity

from .documents import documents, empty_documents, odd_documents, words


def test_text_counts():
    eight = "a b c d e f g h"
    text = f"{eight} x {eight}\n\nsame line\nsame line\n#5 *"
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = line_rules.count_text(text)
    assert (n_words, n_symbols, n_dup_lines, n_repeat) == (23, 2, 1, 16)
    assert word_chars == len("".join(text.split()))
    assert line_rules.count_text("") == (0, 0, 0, 0, 0)


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    shared = "subscribe to our letter today 12"
    texts = [f"{shared}\n{words(40, k)}" for k in range(40)] + ["\n".join([shared.replace("12", "77")] * 2 + [words(22, 90)[:9]]) + " x" * 12]
    docs = documents(spark, texts).withColumn("source", F.lit("one"))
    kept = {r["doc_id"]: r["text"] for r in line_rules.keep_good_documents(docs, min_documents=5, max_share=0.1, min_words=10, min_left=0.6).collect()}
    assert sorted(kept) == list(range(40))
    assert all("subscribe" not in t for t in kept.values())


def test_copies_of_a_good_document_are_kept(spark):
    docs = documents(spark, [words(60, 1)] * 50).withColumn("source", F.lit("one"))
    assert line_rules.judge_documents(docs, min_documents=5).filter("kept").count() == 50


def test_long_notices_above_short_texts_are_common(spark):
    notice = f"{words(40, 900)}\n{words(30, 901)}"
    docs = documents(spark, [f"{notice}\n{words(30, k)}" for k in range(60)]).withColumn("source", F.lit("one"))
    kept = {r["doc_id"]: r["text"] for r in line_rules.keep_good_documents(docs, min_left=0.2).collect()}
    assert kept == {k: words(30, k) for k in range(60)}


@pytest.mark.parametrize("own_words", [30, 60, 75])
def test_documents_that_are_mostly_a_notice_are_rejected(spark, own_words):
    notice = "\n".join(words(30, 900 + k) for k in range(10))
    docs = documents(spark, [f"{notice}\n{words(own_words, k)}" for k in range(400)] + [words(60, 990)]).withColumn("source", F.lit("one"))
    assert [r["doc_id"] for r in line_rules.judge_documents(docs).filter("kept").collect()] == [400]


def test_common_lines_equal_a_plain_count_of_near_copy_groups(spark):
    pool = [words(9, 700 + k) for k in range(12)] + ["short line"]
    rng = np.random.default_rng(6)
    texts = ["\n".join([*rng.choice(pool, 4), words(25, k)]) for k in range(60)]
    texts += [t.replace("a", "b", 1) for t in texts[:20]]
    docs = documents(spark, texts)
    group = {r["doc_id"]: r["root"] for r in simhash.near_copies(docs).collect()}
    having: dict[tuple[str, str], set[int]] = {}
    for r in docs.collect():
        for line in r["text"].split("\n"):
            having.setdefault((r["source"], line), set()).add(group[r["doc_id"]])
    all_of = {s: len({group[r["doc_id"]] for r in docs.collect() if r["source"] == s}) for s in ("host0", "host1", "host2")}
    is_common = lambda source, line: (n := len(having[source, line])) > 8 and (len(line.split()) >= 8 or n > 0.5 * all_of[source])
    expected = {r["doc_id"]: {line_rules.line_hash(line.encode()) for line in r["text"].split("\n") if is_common(r["source"], line)} for r in docs.collect()}
    judged = line_rules.judge_documents(docs, min_documents=8, max_share=0.5).collect()
    assert {r["doc_id"]: set(r["common_lines"] or ()) for r in judged} == expected and any(expected.values())


def test_edited_copies_count_as_one_document(spark):
    lines = [words(30, k) for k in range(5)]
    edited = ["\n".join([*lines[: k % 5], f"{lines[k % 5]} edit{chr(97 + k)}", *lines[k % 5 + 1 :]]) for k in range(25)]
    docs = documents(spark, edited).withColumn("source", F.lit("one"))
    assert {r["doc_id"]: r["text"] for r in line_rules.keep_good_documents(docs).collect()} == dict(enumerate(edited))


def test_long_lines_are_common_in_hosts_of_every_size(spark):
    footer, greeting = words(12, 900), "hello there"
    texts = [f"{words(25, k)}\n{footer}\n{greeting}" if k < 12 else words(25, k) for k in range(1500)]
    docs = documents(spark, texts).withColumn("source", F.lit("one"))
    kept = {r["doc_id"]: r["text"] for r in line_rules.keep_good_documents(docs).collect()}
    assert kept == {k: f"{words(25, k)}\n{greeting}" if k < 12 else words(25, k) for k in range(1500)}


def test_very_many_edited_copies_keep_their_lines(spark):
    lines = [words(40, k).split() for k in range(5)]
    edited = []
    for k in range(700):
        copy = [list(line) for line in lines]
        copy[k % 5][k // 5 % 40] = f"edit{chr(97 + k % 26)}{chr(97 + k // 26)}"
        edited.append("\n".join(map(" ".join, copy)))
    docs = documents(spark, edited).withColumn("source", F.lit("one"))
    assert {r["doc_id"]: r["text"] for r in line_rules.keep_good_documents(docs).collect()} == dict(enumerate(edited))


def test_line_rules_on_odd_rows(spark):
    docs = odd_documents(spark)
    judged = line_rules.judge_documents(docs)
    assert judged.count() == docs.count()
    kept = line_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in judged.filter("kept").collect())


BASE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for kind, pattern in enumerate(BASE_PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0
            fits = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 13 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)
            if fits[kind]:
                spans.append((kind, *m.span()))
    return spans


def test_identifiers_equal_the_patterns():
    parts = ["a.b@c.de", "@x.y", "a@b", "a@b@c.d.e", "..@a.b", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "010.001.2.0003", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567", "+1+2 33", "+49.30.1234567", "é", "\n", "12"]
    rng = np.random.default_rng(1)
    for _ in range(500):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", ".", "-"]) for _ in range(6))
        assert personal_data.identifiers(text) == plain_identifiers(text), text


def test_disclosing_words_are_generalised(spark):
    texts = [f"{words(30, k)} callback +1 (555) 123-{4000 + k} {words(30, k + 200)}" for k in range(60)] + [None, "", "callback later"]
    docs = documents(spark, texts)
    assert dict(personal_data.disclosing_terms(docs).collect()) == {"callback": "phone"}
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert "[phone context] [phone] " in cleaned[0] and cleaned[60] is None and cleaned[62] == "[phone context] later"
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert [texts[0][s["start"] : s["end"]] for s in spans[0]] == ["+1 (555) 123-4000", "callback"] and spans[61] == []


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_rare_disclosing_words_are_found_among_many_identifiers(spark, monkeypatch, broadcast):
    monkeypatch.setattr(personal_data.rows, "BROADCAST_ROWS", broadcast)
    # Addresses made up for the test: 25 beside one word, 3,000 beside others.
    common = [" ".join(f"{words(8, 40 * k + j)} n{k}x{j}@example.org" for j in range(30)) for k in range(100)]
    rare = [f"{words(60, 9000 + k)} Writeto r{k}@example.org {words(60, 9500 + k)}" for k in range(25)]
    docs = documents(spark, [*common, *rare])
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert len(cleaned) == 125 and all("[email context] [email]" in cleaned[k] for k in range(100, 125))


def test_names_that_give_away_one_address_are_removed(spark):
    # Names and addresses made up for the test. Quillon always stands beside one address, Marden beside several
    # and alone, Tessaly beside one but in copies of a single text.
    texts = [f"{words(20, k)} write to Quillon quillon@example.org {words(20, k + 50)}" for k in range(5)]
    texts += [f"{words(20, k)} write to Marden m{k % 2}@example.org {words(20, k + 50)}" for k in range(100, 110)]
    texts += [f"Tessaly tessaly@example.org {words(20, 200)}"] * 9 + [f"write to us {words(20, k)}" for k in range(300, 330)]
    docs = documents(spark, texts)
    assert dict(personal_data.disclosing_terms(docs).collect()) == {"quillon": "email"}
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.remove_personal_data(docs).collect()}
    assert all("write to [email context] [email]" in cleaned[k] for k in range(5)) and "Marden [email]" in cleaned[5]


def test_personal_data_of_odd_rows(spark):
    docs = odd_documents(spark)
    cleaned = personal_data.remove_personal_data(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(str, cleaned.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    assert personal_data.find_personal_data(empty_documents(spark)).count() == 0


def test_license_phrases_and_notices(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Released under the MIT License.": ["mit"],
        "ALL RIGHTS RESERVED all rights reserved": ["reserved"],
        "the apache flew, a version of 2 licenses": [],
    }
    texts = [f"{words(40, k)} {n} {words(20, k + 9)}" for k, n in enumerate(notices)] + [words(50, k) for k in range(100, 140)] + [None, ""]
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[k]["labels"] for k in range(len(notices))] == list(notices.values())
    assert (rows[3]["n_base"], rows[3]["first_word"], rows[3]["last_word"]) == (2, 40, 43)
    assert rows[2]["score"] > 0.9 and rows[4]["score"] == 0
    assert all(not rows[k]["labels"] and rows[k]["first_word"] is None for k in range(5, len(texts)))
    assert license_scan.scan_licenses(odd_documents(spark)).count() == odd_documents(spark).count()
    assert license_scan.scan_licenses(empty_documents(spark)).count() == 0


def test_license_bodies_are_found_without_the_name(spark):
    bodies = {
        "mit": "# The above copyright notice and this permission notice shall be\n# included in all copies or substantial portions of the Software.",
        "bsd": " * 1. Redistributions of source code must retain the above copyright\n *    notice, this list of conditions and the following disclaimer.",
        "gpl-3.0": "All rights granted under this License are granted for the term of\ncopyright on the Program, and are irrevocable provided the stated\nconditions are met.",
        None: "The software must retain the above conditions, and this permission is granted to all recipients of copies under the terms of the program.",
    }
    texts = [f"{words(40, k)}\n{body}\n{words(20, k + 9)}" for k, body in enumerate(bodies.values())] + [words(50, k) for k in range(100, 120)]
    rows = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[k] for k in range(len(texts))] == [[label] if label else [] for label in bodies] + [[]] * 20


def test_every_license_sentence_is_found_in_its_own_text():
    weights = dict.fromkeys(license_scan.VOCABULARY, 1.0)
    index = license_scan.RareWordIndex(weights)
    for template in license_scan.NOTICES:
        labels, score = index.scan([b"before", *template.words, b"after"])
        assert template.label in labels and score == pytest.approx(1), template


def test_toxicity_on_held_out_documents(spark):
    insults = ["idiot", "stupid", "scum", "worthless", "zorbik", "zorbelt", "zorbam"]
    rng = np.random.default_rng(2)
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [" ".join([words(40, k), *(rng.choice(insults, 4) if bad else []), words(10, k + 999)]) for k, bad in enumerate(toxic)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic) if k % 5], "doc_id long, toxic int")
    scores = {r["doc_id"]: (r["score"], r["predicted"]) for r in toxicity.score_toxicity(docs, labels).collect()}
    right = [scores[k][1] == int(toxic[k]) for k in range(0, 400, 5)]
    assert sum(right) >= 0.95 * len(right)
    assert scores[400] == scores[401] and scores[400][1] == 0
    assert all(0 <= score <= 1 for score, _ in scores.values())
    unlabelled = toxicity.score_toxicity(odd_documents(spark), labels.filter("false"))
    assert unlabelled.count() == odd_documents(spark).count()
    assert toxicity.score_toxicity(empty_documents(spark), labels).count() == 0


def test_correlated_voters_are_grouped():
    rng = np.random.default_rng(4)
    label = rng.random(20_000) < 0.2
    vote = lambda right, wrong: np.where(label, rng.random(len(label)) < right, rng.random(len(label)) < wrong)
    first = vote(0.8, 0.05)
    votes = np.stack([first, first ^ (rng.random(len(label)) < 0.02), vote(0.7, 0.02), vote(0.6, 0.02), vote(0.9, 0.1)], axis=1).astype(int)
    rows, n = np.unique(votes, axis=0, return_counts=True)
    model = toxicity.LabelModel(5)
    model.fit(rows, n.astype(float))
    assert sorted(map(sorted, model.groups)) == [[0, 1], [2], [3], [4]]
    assert model.prior == pytest.approx(0.2, abs=0.02)


def test_targets_are_shared_again_above_the_limit():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.share_out([10, 0, 10], [1, 1, 1], 60, 2) == [20, 0, 20]


def test_split_blocks_add_up():
    quotas = np.array([100, 7, 0, 33])
    shards = mixing.split_blocks(quotas, 6, np.random.default_rng(1))
    assert shards.shape == (6, 4) and (shards.sum(axis=0) == quotas).all() and np.ptp(shards.sum(axis=1)) <= 2


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark, [words(20 + k % 7, k) for k in range(600)])
    rows = mixing.allot(docs, weigh=mixing.cycled_weights((5, 2, 1)), shards=4).select("row.source", "size", "target", F.size("in_shards").alias("n")).collect()
    assert max(r["n"] for r in rows) <= 2
    for source in ("host0", "host1", "host2"):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["n"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    mixed = [r["doc_id"] for r in mixing.mix(docs, shards=4).collect()]
    assert mixed == [r["doc_id"] for r in mixing.mix(docs, shards=4).collect()] and mixed != sorted(mixed)


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.allot(docs).count() == docs.count()
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(empty_documents(spark)).count() == 0
