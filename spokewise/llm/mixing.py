"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are dealt into blocks. Its target says how many times
each block is drawn. The drawn blocks of all sources are split between two
halves of the output shards as drawing without replacement would, then each half
is split again, down to single shards. Every shard then takes its own run of each
source's permuted blocks and orders its rows at random. All choices follow from
``seed``, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.rows import WORD_SQL, cut_lineage, packed, text_or_empty


def share_out(words: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total``.

    No target exceeds ``most`` times its source's words. What is cut off is
    shared again among the others by weight until none is above.
    """
    targets = [0.0] * len(words)
    free, left = {k for k, w in enumerate(words) if w > 0}, total
    while free:
        weight = sum(weights[k] for k in free)
        above = {k for k in free if left * weights[k] / weight > most * words[k]}
        for k in above or free:
            targets[k] = most * words[k] if above else left * weights[k] / weight
        left -= sum(targets[k] for k in above)
        free -= above or free
    return targets


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source every shard gets; rows are shards, and columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_blocks(half, left, rng), split_blocks(quotas - half, shards - left, rng)])


def cycled_weights(cycle: Sequence[float]):
    """Weights for sources in code point order, null last: ``cycle`` over and over."""
    return lambda names: [cycle[k % len(cycle)] for k in range(len(names))]


def allot(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    weigh=cycled_weights((1,)),
    total_share: float = 1.5,
    most: float = 2.0,
    shards: int | None = None,
    blocks: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with the output shards that get it.

    ``weights`` gives a weight by source; without it ``weigh`` does, from the
    sorted names. The mix holds ``total_share`` times all words, and no row more
    than ``most`` times. Columns beside ``row``: ``size`` (words, null texts
    none), ``source_size``, ``target`` and ``in_shards``.

    Each source is dealt into ``blocks``, which decide what is drawn: the same
    documents with the same ``blocks`` and ``seed`` give the same draws in every
    session, however many ``shards`` there are. Sources are what a mixture is
    configured by. Their list, and the number of blocks of each in every shard,
    are held by the driver: some thousand sources, not millions of hosts.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(blocks)).cast("int")
    source = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))  # never null, so it can be joined on
    sized = packed(docs, source=source, size=F.regexp_count(text_or_empty(docs["text"]), F.lit(WORD_SQL)).cast("long"), block=block)
    block_words = cut_lineage(sized.groupBy("source", "block").agg(F.sum("size").alias("words")))  # read three times below

    totals = {r["source"]: r["words"] for r in block_words.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    keys = sorted(totals, key=lambda key: (not key, key))
    names = [key[1:] if key else None for key in keys]
    words = [totals[key] for key in keys]
    chosen = [weights.get(name, 0.0) for name in names] if weights else weigh(names)
    targets = share_out(words, chosen, total_share * sum(words), most)
    table = spark.createDataFrame([*zip(keys, words, targets, strict=True)], "source string, source_size long, target double")

    # Whole passes over a source, then blocks in order as long as they bring it nearer to its target.
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    nearer = so_far - F.col("words") / 2 <= F.col("target") - passes * F.col("source_size")
    draws = F.least(passes + nearer.cast("int"), F.lit(math.floor(most)))
    drawn = block_words.join(table, "source").withColumn("draws", draws).filter("draws > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "draws")).alias("turn"))

    counts = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.count("*").alias("n")).collect()}
    quotas = np.array([counts.get(key, 0) for key in keys], np.int64)
    ends = split_blocks(quotas, shards, np.random.default_rng(seed)).cumsum(axis=0).T.tolist()
    dealt = spark.createDataFrame([*zip(keys, ends, strict=True)], "source string, ends array<int>")
    place = F.row_number().over(Window.partitionBy("source").orderBy("turn", F.xxhash64(F.lit(seed), "turn", "block"), "block"))
    placed = drawn.withColumn("place", place).join(dealt, "source").withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
    plan = placed.groupBy("source", "block").agg(F.collect_list("shard").alias("in_shards"))
    in_shards = F.coalesce("in_shards", F.array().cast("array<int>")).alias("in_shards")
    return sized.join(plan, ["source", "block"], "left").join(table, "source").select("row", "size", "source_size", "target", in_shards)


def mix(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, some repeated and some left out, one output partition for each shard."""
    shards = settings.pop("shards", None) or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = allot(docs, seed=seed, shards=shards, **settings).select("row", F.posexplode("in_shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "shard", "copy", "row.doc_id", "row.text")
    return copies.withColumn("order", order).repartition(shards, "shard").sortWithinPartitions("shard", "order").select("row.*")
