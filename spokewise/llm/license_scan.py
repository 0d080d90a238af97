"""License notices found with a positional index of rare words.

For each notice template the words with the highest inverse document frequency in
the corpus are indexed with their positions. A document is looked up by those
words. Where they stand at the same distances as in the template, the place is
checked for the template's mandatory phrases and scored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, text_or_empty

# Phrases whose every place counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, notice, and the phrases that must stand in it. First come the notices that
# name a license, then sentences from the bodies of licenses, by which a text is
# found that holds the terms alone.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    ("mit", "Released under the MIT License", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ("free of charge", "associated documentation files")),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", ("gnu general public license", "free software foundation")),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License version 3", ("gnu affero general public license",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    ("cc0-1.0", "dedicated to the public domain under CC0 1.0 Universal", ("cc0 1 0",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("apache-2.0", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work", ("no charge royalty free irrevocable copyright license", "derivative works")),
    ("apache-2.0", "You must give any other recipients of the Work or Derivative Works a copy of this License", ("recipients of the work or derivative works",)),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", ("this permission notice shall be included", "substantial portions of the software")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", ("with or without fee is hereby granted", "appear in all copies")),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer", ("redistributions of source code must retain",)),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution", ("redistributions in binary form must reproduce",)),
    ("gpl-3.0", "All rights granted under this License are granted for the term of copyright on the Program, and are irrevocable provided the stated conditions are met", ("term of copyright on the program", "stated conditions are met")),
    ("gpl-2.0", "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License", ("notice placed by the copyright holder", "this general public license")),
    ("agpl-3.0", "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network", ("prominently offer all users", "through a computer network")),
    ("mpl-2.0", "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You contribute, must be under the terms of this License", ("covered software in source code form",)),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means", ("anyone is free to copy modify publish use compile sell or distribute this software",)),
    ("cc0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights", ("waives abandons and surrenders",)),
)

# Everything but digits, letters and bytes of non-ASCII characters parts words.
_PARTING = [b for b in range(128) if not (chr(b).isdigit() or chr(b).islower())]
TO_SPACES = bytes.maketrans(bytes(_PARTING), b" " * len(_PARTING))


def license_words(text: str) -> list[bytes]:
    return text.encode().lower().translate(TO_SPACES).split()


@dataclass
class Template:
    label: str
    words: list[bytes]
    phrases: list[bytes]


NOTICES = [Template(label, license_words(text), [b" %s " % p.encode() for p in phrases]) for label, text, phrases in TEMPLATES]
VOCABULARY = frozenset(w for t in NOTICES for w in t.words)


class RareWordIndex:
    """Positions of each template's ``anchors`` rarest words."""

    def __init__(self, weights: dict[bytes, float], anchors: int = 3, slack: int = 2, least_score: float = 0.7):
        self.weights, self.slack, self.least_score = weights, slack, least_score
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, template in enumerate(NOTICES):
            rare = sorted(set(template.words), key=lambda w: (-weights[w], w))[:anchors]
            self.needed.append(min(2, len(rare)))
            for place, word in enumerate(template.words):
                if word in rare:
                    self.postings[word].append((k, place))

    def starts(self, words: list[bytes]) -> dict[int, list[int]]:
        """For each template, where it would start by at least two of its rare words, near-equal starts once."""
        if self.postings.keys().isdisjoint(words):
            return {}
        seen: dict[int, dict[int, set[bytes]]] = defaultdict(lambda: defaultdict(set))
        for at, word in enumerate(words):
            for k, place in self.postings.get(word, ()):
                seen[k][at - place].add(word)
        found = {}
        for k, by_start in seen.items():
            starts: list[int] = []
            for start in sorted(by_start):
                near = set().union(*(by_start[s] for s in range(start, start + self.slack + 1) if s in by_start))
                if len(near) >= self.needed[k] and (not starts or start > starts[-1] + self.slack):
                    starts.append(start)
            if starts:
                found[k] = starts
        return found

    def scan(self, words: list[bytes]) -> tuple[set[str], float]:
        """Labels of the notices in a text and the best score, the weighted share of a notice's words found in place."""
        labels, best = set(), 0.0
        for k, starts in self.starts(words).items():
            template = NOTICES[k]
            total = sum(self.weights[w] for w in template.words)
            for start in starts:
                near = words[max(0, start - self.slack) : max(0, start + len(template.words) + 2 * self.slack)]
                joined = b" %s " % b" ".join(near)
                if all(phrase in joined for phrase in template.phrases):
                    score = sum(self.weights[w] for w in template.words if w in near) / total
                    if score >= self.least_score:
                        labels.add(template.label)
                        best = max(best, score)
        return labels, min(best, 1.0)


def phrase_places(words: list[bytes]) -> dict[str, list[int]]:
    """Word positions at which each of :data:`PHRASES` starts."""
    joined = b" %s " % b" ".join(words)
    places: dict[str, list[int]] = {}
    for phrase in PHRASES:
        sought, at, word, counted = b" %s " % phrase.encode(), -1, 0, 0
        while (at := joined.find(sought, at + 1)) >= 0:
            word += joined.count(b" ", counted, at)
            counted = at
            places.setdefault(phrase, []).append(word)
    return places


def word_weights(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency over all of ``docs`` for the words of the templates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, Counter()
        for batch in batches:
            n += batch.num_rows
            for value in batch.column(0):
                seen.update(VOCABULARY.intersection(license_words(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([b"", *seen], pa.binary()), pa.array([n, *seen.values()], pa.int64())], ["word", "n"])

    rows = docs.select(text_or_empty(docs["text"]).alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    having = {bytes(r["word"]): r["n"] for r in rows}  # at most one row for each word of the templates
    n = having.get(b"", 0)
    return {w: math.log((n + 1) / (having.get(w, 0) + 1)) + 0.01 for w in VOCABULARY}


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, phrase places, labels and score of every row.

    ``base_labels`` come from the fixed phrases, ``labels`` also from the
    templates. Null and empty texts have none, and score 0.
    """
    bound_batches(docs)
    weights = word_weights(docs)

    def scan(texts: pa.Array) -> pa.Array:
        index, rows = RareWordIndex(weights), []
        for value in texts:
            words = license_words(value.as_py())
            places = phrase_places(words)
            starts = [p for found in places.values() for p in found]
            base = {PHRASES[p] for p in places}
            more, score = index.scan(words)
            rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(base), sorted(base | more), score))
        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    found = F.arrow_udf(scan, f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")(text_or_empty(docs["text"]))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
