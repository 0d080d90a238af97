"""Near-duplicate detection with SimHash fingerprints and a generalised pigeonhole index.

The 64 bits are grouped into partitions, correlated bits together. Two
fingerprints that differ in at most ``distance`` bits must, in some partition,
differ in no more than that partition's own threshold, as long as the thresholds
plus one add up to ``distance + 1``. Dynamic programming picks the thresholds
with the fewest expected candidates. Fingerprints that share a probe key are
compared bit by bit, and links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, cut_lineage, packed, text_or_empty
from spokewise.operators.components import connected_components

BITS = 64
SEED = 42

# Fingerprints compared at once. Larger groups are dealt out in pairs of blocks.
BLOCK = 2048


def simhash(text: str, shingle_words: int = 3) -> int:
    """The fingerprint of a text: each bit is set if over half of its shingles' hashes have it.

    A-Z count as lower case. Texts with fewer words have one shingle of all
    their words; texts without words get zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    spread = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spread), repeat(SEED)), "<u8")
    total = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 100_000):
        part = hashes[k : k + 100_000].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: str | Column = "text", shingle_words: int = 3) -> Column:
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprint(text_or_empty(text))


@dataclass(frozen=True)
class Partition:
    mask: int
    threshold: int


def _together(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["pair", "n"])

    rows = fingerprints.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()  # 4096 rows
    both = np.zeros(BITS * BITS)
    for pair, n in rows:
        both[pair] = n
    return fingerprints.count(), both.reshape(BITS, BITS)


def _group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """``parts`` groups of near-equal size; each starts at a free bit and takes the bits most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    correlation = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(correlation, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda b: (max((correlation[b, c] for c in free), default=0), -b))]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: (correlation[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _within(differ: np.ndarray) -> np.ndarray:
    """Chance that at most 0, 1, 2, ... of the bits differ, given each bit's chance."""
    exactly = np.array([1.0])
    for p in differ:
        exactly = np.convolve(exactly, [1 - p, p])
    return exactly.cumsum()


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[Partition]:
    """Bit groups and thresholds that give the least work for ``n`` fingerprints.

    A threshold of t costs one probe row for each way to flip up to t bits, and
    the pairs expected to differ in at most t bits of the group. A group may be
    left out altogether.
    """
    share = np.diag(both) / max(n, 1)
    best: tuple[float, list[Partition]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _group_bits(n, both, parts)
        plans: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
        for group in groups:
            within = _within(2 * share[group] * (1 - share[group]))
            probes = np.cumsum([len(list(combinations(group, t))) for t in range(3)])
            extended: dict[int, tuple[float, list[Partition]]] = {}
            for used, (cost, chosen) in plans.items():
                for threshold in range(-1, min(2, distance - used) + 1):
                    more, then = 0.0, chosen
                    if threshold >= 0:
                        more = n * float(probes[threshold]) + n * n / 2 * float(within[threshold])
                        then = [*chosen, Partition(sum(1 << b for b in group), threshold)]
                    at = used + threshold + 1
                    if cost + more < extended.get(at, (float("inf"), []))[0]:
                        extended[at] = (cost + more, then)
            plans = extended
        if distance + 1 in plans:
            best = min(best, plans[distance + 1], key=lambda x: x[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keys_of(part: int, partition: Partition) -> Column:
    """Array of (part, key): the partition's bits as they are, then with up to its threshold of them flipped."""
    bits = [b for b in range(BITS) if partition.mask >> b & 1]
    flips = [sum(1 << b for b in flip) for t in range(partition.threshold + 1) for flip in combinations(bits, t)]
    own = F.col("fp").bitwiseAND(F.lit(_signed(partition.mask)))
    key = lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key"))
    return F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), key)


def spanning_links(values: list[int], distance: int) -> list[tuple[int, int]]:
    """Links that join all values reachable over steps of at most ``distance`` bits; never a link more than needed."""
    if len(values) == 2:
        a, b = values
        return [(a, b)] if ((a ^ b) & (2**BITS - 1)).bit_count() <= distance else []
    rest, links = np.array(values, np.int64), []
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            links += [(int(at), int(x)) for x in rest[near]]
            todo += list(rest[near])
            rest = rest[~near]
    return links


def near_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits, directly or over others."""
    n, both = _together(fingerprints)
    partitions = plan_partitions(n, both, distance)
    keys = fingerprints.select("fp", F.explode(F.concat(*[_keys_of(k, p) for k, p in enumerate(partitions)])).alias("at")).select("fp", "at.part", "at.key")
    sizes = keys.groupBy("part", "key").agg(F.count("*").alias("size")).filter("size > 1")
    # A group of many blocks is compared in pairs of blocks, so no task gets it whole.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = keys.join(sizes, ["part", "key"]).select("fp", "part", "key", own.alias("own"), other)
    groups = (
        dealt.groupBy("part", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.array_sort(F.collect_set("fp")).alias("fps"))
        .filter(F.size("fps") > 1)
    )

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def link(values: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array(([{"a": a, "b": b} for a, b in spanning_links(v.as_py(), distance)] for v in values), kind)

    return groups.select(F.explode(link("fps")).alias("e")).select("e.a", "e.b").distinct()


def group_near_copies(signed: DataFrame, distance: int = 3) -> DataFrame:
    """``fp``, ``root`` and ``component_id`` for every distinct fingerprint of ``signed`` (doc_id, fp).

    ``root``, the smallest fingerprint reachable over links, identifies the group.
    ``component_id`` is the smallest doc_id in it; rows without doc_id do not
    count, and a group of only such rows has none.
    """
    smallest = cut_lineage(signed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(smallest.select("fp"), distance))
    rooted = smallest.join(roots, smallest["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(ids, "root").select("fp", "root", "component_id")


def near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fp``, ``root`` and ``component_id`` for every row of ``docs``. Null texts count as empty."""
    bound_batches(docs)
    signed = cut_lineage(docs.select("doc_id", simhash_column(docs["text"], shingle_words).alias("fp")))
    return signed.join(group_near_copies(signed, distance), "fp").select("doc_id", "fp", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id, of equal ones any."""
    bound_batches(docs)
    kept = (
        near_copies(docs, shingle_words, distance)
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "fp")).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.fp").alias("kept_fp"))
    )
    rows = packed(docs, doc_id=docs["doc_id"], fp=simhash_column(docs["text"], shingle_words))
    chosen = rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["fp"] == kept["kept_fp"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "fp"]).select("row.*")
