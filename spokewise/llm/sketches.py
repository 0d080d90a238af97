"""Threshold-scaled document sketches, in Spark expressions alone.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its
size follows the document's, so a short text can be found inside a much longer
one. The sketch of several texts together is :func:`merged` from theirs. A text
whose hashes all lie above keeps its least one, so only texts without words have
an empty sketch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.rows import packed, text_or_empty

SHINGLE_WORDS = 5
FRACTION = 1 / 4
LEAST = -(2**63)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _below(hashes: Column, fraction: float) -> Column:
    limit = F.lit(LEAST + int(fraction * 2**64))
    return _let(F.filter(hashes, lambda h: h < limit), lambda low: F.when((F.size(low) > 0) | (F.size(hashes) == 0), low).otherwise(F.array(F.array_min(hashes))))


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """Sorted distinct hashes of the text's shingles of five lower-case words; fewer words are one shingle."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS)
        each = F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(SHINGLE_WORDS)]))
        return F.when(F.size(h) >= SHINGLE_WORDS, each).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))

    return F.array_sort(F.array_distinct(_let(_let(hashed, shingles), lambda all_hashes: _below(all_hashes, fraction))))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts' shingles together."""
    return F.array_sort(_let(F.array_union(a, b), lambda both: _below(both, fraction)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has; 1 for two empty sketches, 0 for one."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.greatest(smaller, F.lit(1))
    return F.when(smaller > 0, shared).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_string(sketched: Column) -> Column:
    """The hashes as 16 lower-case hexadecimal digits each, one after the other."""
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def _numbers(values: list[int]) -> Column:
    """A constant array of longs."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row after it in descending ``order``; after the last comes the first.

    Spark deals the keys alone into ranges. Their first keys, a pair of numbers for
    each range, then tell every row its range by binary search. Each range also gets
    the first row of the range after it, so no task sees more than its range. Nulls
    come last; rows that tie are ordered, and spread over ranges, by the hash of
    ``columns``.
    """
    place, tie = F.coalesce(docs[order].cast("long"), F.lit(LEAST)), F.xxhash64(*[docs[c] for c in columns])
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # with a number, Spark does not merge ranges of few keys but long texts
    ranged = docs.select(place.alias("place"), tie.alias("tie")).repartitionByRange(ranges, F.desc("place"), F.desc("tie")).withColumn("range", F.spark_partition_id())
    first = ranged.groupBy("range").agg(F.max(F.struct("place", "tie")).alias("first")).select("first.*").collect()  # a row for each range
    firsts = sorted(map(tuple, first), reverse=True) or [(LEAST, LEAST)]
    places, ties = (_numbers([key[k] for key in firsts]) for k in (0, 1))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(firsts).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        there = F.get(places, at + step), F.get(ties, at + step)
        begun = (there[0] > F.col("place")) | ((there[0] == F.col("place")) & (there[1] >= F.col("tie")))
        return F.when(begun, at + step).otherwise(at)

    keyed = packed(docs, place=place, tie=tie).withColumn("range", F.aggregate(steps, F.lit(0), further))
    is_first = (F.get(places, F.col("range")) == F.col("place")) & (F.get(ties, F.col("range")) == F.col("tie"))
    own = F.struct("range", F.lit(False).alias("extra"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("extra"))
    sent = keyed.select("row", "place", "tie", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))).alias("to"))
    following = Window.partitionBy("to.range").orderBy("to.extra", F.desc("place"), F.desc("tie"))
    with_lead = sent.select("row", "to", *[F.lead(F.col("row")[c]).over(following).alias(f"next_{c}") for c in columns])
    return with_lead.filter("not to.extra").select("row.*", *[f"next_{c}" for c in columns])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``sketch`` of every row."""
    text = text_or_empty(docs["text"])
    return docs.select("doc_id", text.alias("text"), sketch(text).alias("sketch"))
