"""Period-over-period changes, moving averages and filling empty calendar months.

These run on aggregates with at most one row per calendar month, so their
windows may order the whole result in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous(value: Column, order: Sequence[Column], within: Sequence[str] | None = None) -> Column:
    """The value on the previous row; NULL on the first row."""
    window = Window.partitionBy(*within).orderBy(*order) if within else Window.orderBy(*order)
    return F.lag(value, 1).over(window)


def trailing(order: Sequence[Column], rows: int, within: Sequence[str] | None = None) -> Window:
    """Frame of the current row and up to ``rows - 1`` rows before it."""
    window = Window.partitionBy(*within).orderBy(*order) if within else Window.orderBy(*order)
    return window.rowsBetween(-(rows - 1), Window.currentRow)


def fill_months(monthly: DataFrame, values: Sequence[str], zero: Column) -> DataFrame:
    """``monthly`` (year, month, ``values``) with every missing calendar month added.

    Months between the first and the last row that have no row get ``zero``
    in each of ``values``. Each month learns the next month present from a
    ``lead`` over the (small) monthly result and emits itself plus the empty
    months before that one, so no calendar is joined back. Rows with a NULL
    year or month are dropped.
    """
    start = F.make_date("year", "month", F.lit(1))
    dated = monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()).withColumn("_start", start)
    with_next = dated.withColumn("_next", F.lead("_start").over(Window.orderBy("_start")))
    last = F.coalesce(F.add_months("_next", -1), F.col("_start"))
    spans = with_next.withColumn("_month", F.explode(F.sequence("_start", last, F.expr("INTERVAL 1 MONTH"))))
    present = F.col("_month") == F.col("_start")
    return spans.select(
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        *[F.when(present, F.col(v)).otherwise(zero).alias(v) for v in values],
    )
