"""Customer counts that can be stored and combined for any regions and months.

A sketch of each region's customers in a month takes a few kilobytes, whatever
the number of customers. Sketches of several regions and months can be united, and
a customer in more than one of them counts once. Estimates are within 1 percent in
three cases of four, and hardly ever more than 4 percent off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.datasets import shard_columns, with_regions
from spokewise.sources.tables import RetailTables

SKETCH_BITS = 14


def write_customer_counts(tables: RetailTables, folder: str) -> DataFrame:
    """Write ``region``, ``month`` (its first day) and the sketch ``customers`` to the new ``folder`` and read them back."""
    rows = shard_columns(tables, "territory_key", "customer_key", "order_date").where("order_date is not null")
    months = with_regions(tables, rows).select("region", F.trunc("order_date", "month").alias("month"), "customer_key").distinct()
    known = months.join(tables.customers.select("customer_key").distinct(), "customer_key")
    known.groupBy("region", "month").agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers")).write.parquet(folder)
    return tables.spark.read.parquet(folder)


def customers_in(counts: DataFrame, regions: Sequence[str] | None = None, months: Sequence[str] | None = None) -> float:
    """About how many different customers bought in any of ``regions`` and ``months`` (all if not given)."""
    chosen = counts if regions is None else counts.where(F.col("region").isin(*regions))
    chosen = chosen if months is None else chosen.where(F.col("month").cast("string").isin(*months))
    return float(chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def active_customers(counts: DataFrame, months: int = 12) -> DataFrame:
    """Customers of each region, and of all regions together (NULL), in each month and the ones before it, ``months`` in all.

    Every region has a row for each month from the first to the last of any region.
    """
    first, last = (counts.agg(side("month").alias("m")).scalar() for side in (F.min, F.max))
    step = F.expr("INTERVAL 1 MONTH")
    each = F.explode(F.array("region", F.lit(None))).alias("region")
    reached = F.explode(F.sequence("month", F.least(last, F.add_months("month", months - 1)), step)).alias("month")
    sketches = counts.select(each, "month", "customers").select("region", reached, "customers")
    united = sketches.groupBy("region", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("n"))
    grid = counts.select(each).distinct().select("region", F.explode(F.sequence(first, last, step)).alias("month"), F.lit(0.0).alias("n"))
    return united.union(grid).groupBy("region", "month").agg(F.max("n").alias("active_customers"))
