"""Phrases whose words belong together, mined from relations of sorted occurrences.

A relation holds one entry for each place where a frequent phrase of some length
stands: the place and the phrase. Phrases at adjacent places of one piece of text
overlap in all but one word and form a phrase that is one word longer. So each
round merge-joins a relation with itself by piece and adjacent position, counts
the longer phrases, keeps the frequent ones by a semi-join, and writes the next
relation. A phrase can only be frequent if all parts of it are.

Within a relation a row holds the entries of some documents, ordered by place.
Places count on across a gap from one piece to the next, so that adjacent numbers
always mean adjacent words of one piece. Phrases are 64-bit hashes of their
language and words; the text of frequent ones is kept beside their counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, cut_lineage, stored, text_or_empty
from spokewise.llm.word_windows import STEP

# Where pieces end, as bytes: a new line stands for all of them.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
UNIT = 2_000_000

RELATION = "places array<int>, phrases array<long>"

Entries = tuple[np.ndarray, np.ndarray]  # ordered places, and the phrase at each
Batches = Iterator[pa.RecordBatch]

# Frequent phrases up to this number (40 MB) are sent to every task; more are joined by shuffle.
SENT_PHRASES = 5_000_000

# Different words or phrases that a task counts before it hands them on.
MOST_COUNTED = 250_000

# A row of a relation ends with the document that fills it up to so many entries.
ROW_ENTRIES = 2000


def pieces_of(text: bytes) -> list[list[bytes]]:
    return [words for piece in text.lower().translate(PIECES).split(b"\n") if (words := piece.split())]


def _seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``words`` (one), ``phrase`` and the number ``n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[bytes]] = defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, words in seen.items() for word, n in words.items()]
            hashes = np.fromiter((xxhash.xxh64_intdigest(word, _seed(lang)) for lang, word, _ in rows), np.uint64, len(rows)).view(np.int64)
            seen.clear()
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.binary(), pa.int64()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(hashes)], ["lang", "word", "n", "phrase"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for words in pieces_of(text):
                    seen[lang].update(words)
            if sum(map(len, seen.values())) >= MOST_COUNTED:
                yield counted()
        yield counted()

    partial = docs.mapInArrow(count, "lang string, word binary, n long, phrase long")
    summed = partial.groupBy("lang", "word", "phrase").agg(F.sum("n").alias("n"))
    return summed.select("lang", F.col("word").cast("string").alias("text"), "phrase", "n")


def _located(hashes: list[int], sizes: list[int]) -> Entries:
    return np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes), np.array(hashes, np.uint64)


def _words(batches: Batches) -> Iterator[Entries]:
    """Where each word stands, from rows of lang and text."""
    for batch in batches:
        hashes, sizes = [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seed = _seed(lang)
            for words in pieces_of(text):
                hashes += map(xxhash.xxh64_intdigest, words, repeat(seed))
                sizes.append(len(words))
            if len(hashes) >= ROW_ENTRIES:
                yield _located(hashes, sizes)
                hashes, sizes = [], []
        yield _located(hashes, sizes)


def _entries(batches: Batches) -> Iterator[Entries]:
    """The rows of a relation."""
    for batch in batches:
        for k in range(batch.num_rows):
            places, phrases = (column[k].values.to_numpy() for column in batch.columns)
            yield places, phrases.view(np.uint64)


def _rows(entries: Iterator[Entries]) -> Batches:
    for places, phrases in entries:
        ends = pa.array([0, len(places)], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(v)) for v in (places.astype(np.int32), phrases.view(np.int64))], ["places", "phrases"])


def _longer(places: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join by adjacent place: where phrases one word longer start, and the two phrases they are made of."""
    at = np.flatnonzero(places[1:] == places[:-1] + 1)
    return places[at], phrases[at], phrases[at + 1]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of the phrase that two overlapping ones form."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(STEP) + second
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(STEP)


def _phrase_counts(relation: DataFrame) -> DataFrame:
    """The number ``n`` of all phrases one word longer, named by the two phrases ``first`` and ``second`` that form them."""

    def count(batches: Batches) -> Batches:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            first, second = (np.concatenate([w[k] for w in waiting]) if waiting else np.zeros(0, np.uint64) for k in (0, 1))
            _, at, n = np.unique(_joined(first, second), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64)), pa.array(n)], ["first", "second", "n"])

        for places, phrases in _entries(batches):
            _, first, second = _longer(places, phrases)
            waiting.append((first, second))
            size += len(first)
            if size >= 4 * MOST_COUNTED:
                yield counted()
                waiting, size = [], 0
        yield counted()

    return relation.mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))


def _phrase_of(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(_joined(*(v.to_numpy(zero_copy_only=False).view(np.uint64) for v in (first, second))).view(np.int64))


def _longer_phrases(batches: Batches) -> Iterator[Entries]:
    """The rows of a relation, extended to phrases one word longer."""
    for places, phrases in _entries(batches):
        starts, first, second = _longer(places, phrases)
        yield starts, _joined(first, second)


def _semi_join(rows: DataFrame, read: Callable[[Batches], Iterator[Entries]], frequent: DataFrame) -> DataFrame:
    """The relation of what ``read`` finds in ``rows``, only of phrases in ``frequent``."""
    if frequent.count() > SENT_PHRASES:
        found = rows.mapInArrow(lambda batches: _rows(read(batches)), RELATION).select(F.monotonically_increasing_id().alias("row"), F.arrays_zip("places", "phrases").alias("e"))
        each = found.select("row", F.inline("e")).withColumnRenamed("phrases", "phrase")
        left = each.join(frequent.select("phrase"), "phrase", "left_semi").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("places", "phrase"))).alias("e"))
        return left.select(F.col("e.places").alias("places"), F.col("e.phrase").alias("phrases"))
    # As Arrow columns these are 8 bytes each; as rows they would be many times larger in the driver.
    known = np.sort(frequent.select("phrase").toArrow()["phrase"].to_numpy().view(np.uint64))
    sent = rows.sparkSession.sparkContext.broadcast(known)

    def keep(batches: Batches) -> Batches:
        known = np.append(sent.value, sent.value[-1:])  # so that what comes after the last finds the last
        for places, phrases in read(batches):
            found = known[np.searchsorted(known[:-1], phrases)] == phrases if len(known) else np.zeros(len(phrases), bool)
            yield from _rows([(places[found], phrases[found])])

    return rows.mapInArrow(keep, RELATION)


def frequent_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that stand ``min_count`` times or more in a language.

    The first result has ``lang``, ``text`` (words joined by one space), ``length``
    and the number ``n``; the second has the number ``n`` of all words of each ``lang``.
    """
    bound_batches(docs)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    words = cut_lineage(_word_counts(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    found = [cut_lineage(words.where(F.col("n") >= min_count))]
    relation = None
    for _ in range(2, longest + 1):
        relation = stored(_semi_join(relation, _longer_phrases, found[-1]) if relation else _semi_join(texts, _words, found[-1]))
        counts = _phrase_counts(relation).where(F.col("n") >= min_count)
        first = found[-1].select(F.col("phrase").alias("first"), "lang", F.col("text").alias("start"))
        second = found[-1].select(F.col("phrase").alias("second"), F.substring_index("text", " ", -1).alias("end"))
        texts_of = counts.join(first, "first").join(second, "second")
        found.append(cut_lineage(texts_of.select("lang", F.concat_ws(" ", "start", "end").alias("text"), F.arrow_udf(_phrase_of, "long")("first", "second").alias("phrase"), "n")))
    every = [f.select("lang", "text", F.lit(k).alias("length"), "n") for k, f in enumerate(found, 1)]
    return reduce(DataFrame.unionByName, every), totals


def _part(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how seldom their parts stand apart.

    A phrase of 2 to ``longest`` words that stands ``a`` times is cut in two where
    its parts, standing ``l`` and ``r`` times, make the ``score`` lowest:
    ``2000000 * a // (l + r)``. Phrases inside a longer frequent one that stands at
    least ``covered`` percent as often are left out. Columns: lang, rank, phrase,
    a, l, r, n (all words of the language), score. Null texts are empty, a null
    lang is ``und``, and repeated rows count as often as they stand there.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest)
    phrases = cut_lineage(phrases)
    candidates = phrases.where("length > 1").select("lang", F.col("text").alias("phrase"), "length", F.col("n").alias("a"), F.split("text", " ").alias("words"))
    cuts = candidates.select("lang", "phrase", "length", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("first"), _part(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    side = lambda name, n: phrases.select("lang", F.col("text").alias(name), F.col("n").alias(n))
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * UNIT, F.col("l").cast("decimal(20,0)") + F.col("r"))
    scored = parts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where("length > 2").select("a", "lang", "words", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inside = longer.select("a", "lang", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    within = inside.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    dropped = F.coalesce(100 * F.col("longer").cast("decimal(20,0)") >= covered * F.col("a").cast("decimal(20,0)"), F.lit(False))
    kept = lowest.join(within, ["lang", "phrase"], "left").where(~dropped).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")  # a row for each language
