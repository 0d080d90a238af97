"""Row-number ranking and top-n, per group or over a whole result.

Every ranking in the reports is a ``row_number`` with an explicit tie-breaker,
so a rank is always reproducible. A filter on the rank lets Catalyst plan a
``WindowGroupLimit`` (or ``TakeOrderedAndProject`` for a global top-n), which
keeps only n rows per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(
    df: DataFrame,
    order: Sequence[Column],
    within: Sequence[str] | None = None,
    name: str = "rank",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, restarting for each ``within`` group."""
    window = Window.partitionBy(*within).orderBy(*order) if within else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_n(
    df: DataFrame,
    order: Sequence[Column],
    n: int,
    within: Sequence[str] | None = None,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked ``n`` or better, with their rank."""
    return ranked(df, order, within, name).where(F.col(name) <= n)
