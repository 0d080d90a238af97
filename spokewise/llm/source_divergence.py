"""How far the sources of a language differ in their words, by three-dimensional cube partitioning.

Each source of a language (a group) is a smoothed distribution over the
language's terms. Two groups differ by the sum over all terms of
``(p - q)² / (p + q)``. Groups and terms are dealt into blocks. A task owns one
cell, (group block, group block, term block), for which the groups' slices of that
term block are replicated. It works out the partial sums of its pairs of groups,
which are then added up along the term axis.

Chances are whole billionths and all arithmetic is on integers, so results are
exact and the same in every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, cut_lineage, sent_if_small, stored, text_or_empty

UNIT = 1_000_000_000
SMOOTHING = 2

# Letters A to Z in lower case and every character beyond ASCII belong to a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

GROUP_BLOCK = 32
TERM_BLOCK = 4096

# Different terms that a task counts before it hands them on.
MOST_TERMS = 200_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``occurrences`` and the number of ``documents`` that have it, as counted by each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, having = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in times.items():
                n = len(terms)  # both counters met their terms in the same order
                columns = [pa.repeat(lang, n), pa.repeat(source, n), pa.array(list(terms), pa.binary()), *(pa.array(list(c.values()), pa.int64()) for c in (terms, having[lang, source]))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "documents"])
            times.clear()
            having.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                terms = Counter(text.translate(TERM_BYTES).split())
                times[lang, source].update(terms)
                having[lang, source].update(terms.keys())
            if sum(map(len, times.values())) >= MOST_TERMS:
                yield from counted()
        yield from counted()

    rows = docs.select(text_or_empty("lang"), text_or_empty("source"), text_or_empty().cast("binary"))
    return rows.mapInArrow(count, "lang string, source string, term binary, occurrences long, documents long")


def _kept_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """``occurrences`` of each term in each group and ``in_lang``, for terms in at least ``min_documents`` of a language.

    ``first`` is true in one row of each term. All counts of a term meet in one
    task, at most one for each source and counting task, and are shuffled once.
    """
    met = term_counts(docs).repartition("lang", "term")
    summed = met.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    whole = {"in_lang": F.sum("occurrences").over(of_term), "having": F.sum("documents").over(of_term), "first": F.min("source").over(of_term) == F.col("source")}
    kept = summed.withColumns(whole).where(F.col("having") >= min_documents)
    return kept.select("lang", "source", F.col("term").cast("string").alias("term"), "occurrences", "in_lang", "first")


def chances(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + UNIT * (count + SMOOTHING) // (total + SMOOTHING * terms)``, worked out digit by digit to stay within 64 bits."""
    left, whole = counts.astype(np.int64) + SMOOTHING, total + SMOOTHING * terms
    found = np.zeros(len(left), np.int64)
    for _ in range(3):
        found = found * 1000 + left * 1000 // whole
        left = left * 1000 % whole
    return found + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _cell(rows: pa.Table) -> pa.Table:
    """For each two groups of a cell, the sum over its terms, beyond what terms that neither group has would give.

    Terms without any occurrence in the cell then add nothing and need not be sent.
    """
    groups = rows.drop_columns("slice").to_pylist()
    slices = rows["slice"].combine_chunks()
    ends, sent = slices.offsets.to_numpy(), slices.values
    terms = pc.dictionary_encode(sent.field("term"))
    counts = np.zeros((len(groups), len(terms.dictionary) + 1), np.int64)  # the last column is a term without occurrences
    counts[np.repeat(np.arange(len(groups)), np.diff(ends)), terms.indices.to_numpy()[ends[0] : ends[-1]]] = sent.field("n").to_numpy()[ends[0] : ends[-1]]
    found = np.stack([chances(own, group["total"], group["kept_terms"]) for own, group in zip(counts, groups)])
    table, unseen = found[:, :-1], found[:, -1]
    out = []
    own, other = groups[0]["x"], groups[0]["y"]
    for k, group in enumerate(groups):
        beyond = (_apart(table[k], table) - _apart(unseen[k], unseen)[:, None]).sum(axis=1)
        for j, partner in enumerate(groups):
            # In a cell of two blocks only pairs across them are new.
            if group["source"] < partner["source"] and (own == other or group["block"] != partner["block"]):
                out.append((group["lang"], group["source"], partner["source"], int(beyond[j])))
    kinds = pa.string(), pa.string(), pa.string(), pa.int64()
    return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], ["lang", "a", "b", "beyond"])


def _chance(count: str, total: str) -> Column:
    """:func:`chances` as a Spark expression."""
    part = (F.col(count).cast("decimal(20,0)") + SMOOTHING) * F.lit(UNIT).cast("decimal(12,0)")
    return F.call_function("div", part, F.col(total).cast("decimal(20,0)") + SMOOTHING * F.col("kept_terms").cast("decimal(15,0)")) + 1


def _difference(p: str, q: str) -> Column:
    apart = F.col(p) - F.col(q)
    return F.call_function("div", apart * apart, F.col(p) + F.col(q))


def _pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` and ``value`` for each two sources of a language, ``a`` before ``b``."""
    blocks = F.ceil(F.col("n_groups") / GROUP_BLOCK).cast("int")
    parts = F.ceil(F.col("kept_terms") / TERM_BLOCK).cast("int")
    part = F.pmod(F.xxhash64("term"), parts).cast("int").alias("part")
    slices = counts.select("lang", "source", part, F.struct("term", F.col("occurrences").alias("n")).alias("t")).groupBy("lang", "source", "part").agg(F.collect_list("t").alias("slice"))
    dealt = groups.withColumn("block", F.pmod(F.xxhash64("source"), blocks).cast("int"))
    cells = (
        dealt.where("kept_terms > 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .join(slices, ["lang", "source", "part"], "left")
        .withColumn("slice", F.coalesce("slice", F.array().cast("array<struct<term:string,n:long>>")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("*", F.least("block", "partner").alias("x"), F.greatest("block", "partner").alias("y"))
    )
    beyond = cells.groupBy("lang", "x", "y", "part").applyInArrow(_cell, "lang string, a string, b string, beyond long")
    summed = beyond.groupBy("lang", "a", "b").agg(F.sum("beyond").alias("beyond"))
    side = lambda name: groups.select("lang", F.col("source").alias(name), "kept_terms", F.col("unseen").alias(f"unseen_{name}"))
    pairs = side("a").join(side("b").drop("kept_terms"), "lang").where("a < b").join(summed, ["lang", "a", "b"], "left")
    value = F.coalesce("beyond", F.lit(0)) + F.col("kept_terms") * _difference("unseen_a", "unseen_b")
    return pairs.select("lang", "a", "b", F.when(F.col("kept_terms") > 0, value).otherwise(0).alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every (lang, source) of ``docs``.

    ``part`` is ``pair`` or ``term``. For ``pair`` the items are all other sources
    of the language, the most different first. For ``term`` they are the
    ``top_terms`` terms that set the source apart from its language by being more
    frequent. A language's terms are those in at least ``min_documents`` of its
    documents. Null texts are empty, a null lang or source is the empty string,
    and repeated rows count as often as they stand there. A source without terms
    is compared like any other; without any terms in the language all values are 0.
    """
    bound_batches(docs)
    own = stored(_kept_counts(docs, min_documents))
    langs = cut_lineage(own.groupBy("lang").agg(F.count_if("first").alias("kept_terms"), F.sum("occurrences").alias("lang_total")))
    totals = sent_if_small(own.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")))
    found = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source")).distinct()
    sized = found.join(totals, ["lang", "source"], "left").join(F.broadcast(langs), "lang", "left")
    filled = sized.select("lang", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "kept_terms")], F.count("*").over(Window.partitionBy("lang")).alias("n_groups"))
    zero = filled.withColumn("none", F.lit(0).cast("long"))
    groups = cut_lineage(zero.withColumn("unseen", F.when(F.col("kept_terms") > 0, _chance("none", "total")).otherwise(1)).drop("none"))

    pairs = _pairs(groups, own.join(F.broadcast(langs), "lang"))  # a row for each language
    both = pairs.unionByName(pairs.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    by_pair = both.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")

    marked = own.join(F.broadcast(langs), "lang").join(totals, ["lang", "source"]).withColumns({"p": _chance("occurrences", "total"), "q": _chance("in_lang", "lang_total")})
    by_term = marked.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    place = F.row_number().over(order).alias("rank")
    return by_pair.select("*", place).unionByName(by_term.select("*", place).where(F.col("rank") <= top_terms))
