"""Consolidating yearly shards into one sales relation.

The shards overlap (late lines, reloaded rows, exact copies), so every
consolidation is a deduplicating union. There are three grains and they are
not interchangeable: all columns, the five line columns, and the five line
columns plus the territory. ``repeat_rows`` goes the other way and rebuilds
repeated rows from counts taken before a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five columns that identify a sales line in most reports.
LINE_COLUMNS = ("product_key", "customer_key", "order_date", "order_number", "order_quantity")

# The columns that all lines of an order share.
ORDER_COLUMNS = ("customer_key", "order_date", "order_number")

# The line columns plus the territory of the sale.
TERRITORY_LINE_COLUMNS = LINE_COLUMNS + ("territory_key",)


def union_shards(shards: Sequence[DataFrame]) -> DataFrame:
    """Stack shards by column name; a column missing from one shard reads as NULL there."""
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), shards)


def distinct_rows(rows: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """``rows`` with exact copies (every column equal, NULL equal to NULL) kept once.

    A single shuffle hashed on every column, which spreads even a hot product or
    customer evenly, or on the columns ``together``, whose equal rows then stay in
    one task. Copies are looked for only after it: few of them meet in one
    input split, and a task would hold all different rows of its split in memory.
    """
    return rows.repartition(*(together or rows.columns)).distinct()


def consolidate(shards: Sequence[DataFrame]) -> DataFrame:
    """All distinct shard rows over every column.

    The rows of an order stay together, so they compress better and a task sums them
    before it shuffles totals. Customer and date keep rows apart that share a
    placeholder for the order number.
    """
    return distinct_rows(union_shards(shards), ORDER_COLUMNS)


def distinct_lines(shards: Sequence[DataFrame], columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Distinct rows over ``columns`` only; rows differing elsewhere merge."""
    return distinct_rows(union_shards([shard.select(*columns) for shard in shards]))


# Most copies that one row expands into at once.
COPY_PIECE = 100_000


def copy_pieces(df: DataFrame, count: str, piece: int = COPY_PIECE) -> DataFrame:
    """Each row of ``df`` as pieces of at most ``piece`` copies, in column ``copies``.

    The pieces of a row are numbered from 0 in column ``piece`` and add up to its
    ``count``; ``count`` itself is dropped, and rows with a NULL count or one below 1
    have no piece.
    """
    n = F.col(count).cast("long")
    kept = [c for c in df.columns if c != count]
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(piece)).cast("long"))
    split = df.where(n > 0).select(*kept, n.alias("_n"), F.explode(numbers).alias("piece"))
    size = F.least(F.lit(piece).cast("long"), F.col("_n") - F.col("piece") * piece).cast("int")
    return split.select(*kept, "piece", size.alias("copies"))


def repeat_rows(df: DataFrame, count: str, piece: int = COPY_PIECE, order: Sequence[Column] = ()) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times, without the ``count`` column.

    Rows with a NULL count or one below 1 drop. The count is expanded piece by
    piece (:func:`copy_pieces`), so memory stays bounded and counts beyond the
    range of an int are exact: no array holds more than ``piece`` elements, or
    more than count ÷ ``piece`` piece numbers. The copies of one row are
    streamed out by the task that holds the row.

    With ``order`` the rows come sorted. Only the pieces are then sorted, and the
    pieces of one row may lie in several partitions, so ``piece`` should be small
    beside the rows of a partition.
    """
    kept = [c for c in df.columns if c != count]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number is not merged again
    pieces = copy_pieces(df, count, piece)
    if order:
        pieces = pieces.repartitionByRange(tasks, *order, "piece").sortWithinPartitions(*order)
    else:
        pieces = pieces.repartition(tasks)
    return pieces.select(*kept, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")
