"""Checks of the yearly sales shards: copies, late rows, gaps, unknown keys and odd orders."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators import union_shards
from spokewise.plans import sql_text as sql
from spokewise.plans.datasets import sales_lines
from spokewise.sources.schemas import SHARD
from spokewise.sources.tables import RetailTables

NULL_CHECKS = tuple(f"null_{name}" for name in SHARD.names)
KEY_CHECKS = ("unknown_product_key", "unknown_customer_key", "unknown_territory_key")
CHECKS = ("rows", "exact_copies", "reloaded", "late", *KEY_CHECKS, *NULL_CHECKS)


def _by_shard_year(tables: RetailTables) -> tuple[list[int], DataFrame]:
    """The years in the shards' names, and all shard rows with theirs as ``shard_year``."""
    years = [int(re.search(r"\d{4}$", name)[0]) for name in tables.shard_names]
    return years, union_shards([shard.withColumn("shard_year", F.lit(year)) for year, shard in zip(years, tables.shards)])


def set_aside_unpriced(tables: RetailTables, folder: str) -> None:
    """Write the shard rows whose product is unknown, copies included, to the new ``folder``."""
    _, rows = _by_shard_year(tables)
    known = tables.small("products", tables.products.select("product_key"))
    rows.where("product_key is not null").join(known, "product_key", "left_anti").write.parquet(folder)


def _unknown(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Rows per shard whose ``key`` is not in ``known``; each key is looked up once per shard.

    The lookup marks known keys instead of dropping them: Spark would move an
    anti join below the sum, and then every row would be shuffled by its key.
    """
    keys = rows.where(F.col(key).isNotNull()).groupBy("shard_year", key).agg(F.count("*").alias("n"))
    marked = keys.join(known.withColumn("known", F.lit(True)), key, "left").where("known is null")
    missing = marked.groupBy("shard_year").agg(F.sum("n").alias("row_count"))
    return missing.select("shard_year", F.lit(f"unknown_{key}").alias("check_name"), "row_count")


def sales_quality_report(tables: RetailTables, quarantine: str) -> DataFrame:
    """Row counts per shard and check; rows that no report can price go to the new folder ``quarantine``.

    Equal rows are brought together once and counted for each shard. Keys are looked
    up from the shards' key columns alone. Checks that find nothing are listed with 0.
    """
    set_aside_unpriced(tables, quarantine)
    years, rows = _by_shard_year(tables)
    columns = [c for c in rows.columns if c != "shard_year"]
    copies = rows.groupBy(*columns).agg(*[F.count_if(F.col("shard_year") == year).alias(f"_{year}") for year in sorted(set(years))])
    shards = F.filter(F.array(*[F.struct(F.lit(year).alias("shard_year"), F.col(f"_{year}").alias("n")) for year in sorted(set(years))]), lambda shard: shard["n"] > 0)
    counted = copies.select(*SHARD.names, shards.alias("shards")).select(*SHARD.names, F.col("shards")[0]["shard_year"].alias("first_year"), F.inline("shards"))

    when = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    sums: dict[str, Column] = {
        "rows": F.sum("n"),
        "exact_copies": F.sum("n") - F.count("*"),
        "reloaded": F.count_if(F.col("first_year") < F.col("shard_year")),
        "late": when(F.year("order_date") < F.col("shard_year")),
    }
    sums |= {f"null_{name}": when(F.col(name).isNull()) for name in SHARD.names}
    totals = counted.groupBy("shard_year").agg(*[total.alias(name) for name, total in sums.items()])
    found = [
        totals.unpivot("shard_year", list(sums), "check_name", "row_count"),
        _unknown(rows, "product_key", tables.small("products", tables.products.select("product_key"))),
        _unknown(rows, "customer_key", tables.customers.select("customer_key")),
        _unknown(rows, "territory_key", tables.small("territories", tables.territories.select(F.col("sales_territory_key").alias("territory_key")))),
    ]
    every = tables.spark.createDataFrame([(y, c, 0) for y in years for c in CHECKS], "shard_year int, check_name string, row_count long")
    return reduce(DataFrame.unionByName, [every, *found]).groupBy("shard_year", "check_name").agg(F.sum("row_count").alias("row_count"))


def suspicious_orders(tables: RetailTables) -> DataFrame:
    """Orders with several customers, dates or territories, or with goods entered again under another line number.

    The rows of an order are brought together once; all that follows stays within its partition.
    """
    written = tables.grain("all_rows")
    rows = (union_shards(tables.shards) if written is None else written).repartition("order_number").distinct()
    without_item = rows.groupBy(*[c for c in rows.columns if c != "order_line_item"]).agg(F.count("*").alias("n"))
    # Several distinct counts at once would shuffle every row again for each of them.
    different = lambda name: F.size(F.collect_set(name)).cast("long")
    orders = without_item.groupBy("order_number").agg(
        different("customer_key").alias("customer_count"),
        different("order_date").alias("date_count"),
        different("territory_key").alias("territory_count"),
        (F.sum("n") - F.count("*")).alias("repeated_lines"),
    )
    return orders.where("customer_count > 1 or date_count > 1 or territory_count > 1 or repeated_lines > 0")


def unusual_quantities(tables: RetailTables) -> DataFrame:
    """Sales lines whose quantity is far above what is usual for their product.

    The middle half of a product's lines lies between ``low`` and ``high``; a
    quantity is unusual from three times that distance above ``high`` on, or from 4
    above where most lines are equal. Each product's lines are first counted by
    quantity, so the windows see a few rows for each product.
    """
    lines = sales_lines(tables).where("order_quantity is not null")
    counts = lines.groupBy("product_key", "order_quantity").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("product_key").orderBy("order_quantity"))
    placed = counts.select("product_key", "order_quantity", up_to.alias("up_to"), F.sum("n").over(Window.partitionBy("product_key")).alias("all_lines"))
    quartile = lambda k: F.min(F.when(4 * F.col("up_to") >= k * F.col("all_lines"), F.col("order_quantity")))
    spread = placed.groupBy("product_key").agg(quartile(1).alias("low"), quartile(3).alias("high"))
    above = F.when(F.col("low") == F.col("high"), 3).otherwise(3 * (F.col("high") - F.col("low")))
    limits = spread.select("product_key", (F.col("high") + above).cast("int").alias("usual_max"))
    unusual = lines.join(limits, "product_key").where("order_quantity > usual_max")
    return unusual.select("order_number", "order_date", "customer_key", "product_key", "order_quantity", "usual_max")


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

_YEARS = (2015, 2016, 2017)

SALES_QUALITY_REPORT_SQL = f"""WITH tagged AS (
  {" UNION ALL ".join(f"SELECT {y} AS shard_year, {sql.SHARD_COLUMNS} FROM order_lines_{y}" for y in _YEARS)}),
distinct_rows AS (SELECT DISTINCT * FROM tagged),
earlier AS (SELECT {sql.SHARD_COLUMNS}, min(shard_year) AS first_year FROM distinct_rows GROUP BY ALL),
counts AS (
  SELECT shard_year, 'rows' AS check_name, count(*) AS n FROM tagged GROUP BY 1
  UNION ALL SELECT t.shard_year, 'exact_copies', t.n - d.n
    FROM (SELECT shard_year, count(*) AS n FROM tagged GROUP BY 1) t
    JOIN (SELECT shard_year, count(*) AS n FROM distinct_rows GROUP BY 1) d ON t.shard_year = d.shard_year
  UNION ALL SELECT d.shard_year, 'reloaded', count(*) FILTER (e.first_year < d.shard_year)
    FROM distinct_rows d JOIN earlier e ON {" AND ".join(f"d.{c} IS NOT DISTINCT FROM e.{c}" for c in SHARD.names)} GROUP BY 1
  UNION ALL SELECT shard_year, 'late', count(*) FILTER (year(order_date) < shard_year) FROM tagged GROUP BY 1
  UNION ALL SELECT shard_year, 'unknown_product_key', count(*) FILTER (product_key NOT IN (SELECT product_key FROM products)) FROM tagged GROUP BY 1
  UNION ALL SELECT shard_year, 'unknown_customer_key', count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM customers)) FROM tagged GROUP BY 1
  UNION ALL SELECT shard_year, 'unknown_territory_key', count(*) FILTER (territory_key NOT IN (SELECT sales_territory_key FROM territories)) FROM tagged GROUP BY 1
  {" ".join(f"UNION ALL SELECT shard_year, 'null_{c}', count(*) FILTER ({c} IS NULL) FROM tagged GROUP BY 1" for c in SHARD.names)})
SELECT CAST(shard_year AS INTEGER) AS shard_year, check_name, CAST(n AS BIGINT) AS row_count FROM counts
"""

SUSPICIOUS_ORDERS_SQL = sql.statement(
    """without_item AS (SELECT DISTINCT * EXCLUDE (order_line_item) FROM all_rows)""",
    body="""
SELECT a.order_number, a.customer_count, a.date_count, a.territory_count, a.n - w.n AS repeated_lines
FROM (SELECT order_number, count(DISTINCT customer_key) AS customer_count, count(DISTINCT order_date) AS date_count,
             count(DISTINCT territory_key) AS territory_count, count(*) AS n FROM all_rows GROUP BY 1) a
JOIN (SELECT order_number, count(*) AS n FROM without_item GROUP BY 1) w ON a.order_number = w.order_number
WHERE customer_count > 1 OR date_count > 1 OR territory_count > 1 OR a.n > w.n""",
)

UNUSUAL_QUANTITIES_SQL = sql.statement(
    """spread AS (
  SELECT product_key, quantile_disc(order_quantity, 0.25) AS low, quantile_disc(order_quantity, 0.75) AS high
  FROM lines WHERE order_quantity IS NOT NULL GROUP BY 1)""",
    "limits AS (SELECT product_key, CAST(high + CASE WHEN low = high THEN 3 ELSE 3 * (high - low) END AS INTEGER) AS usual_max FROM spread)",
    body="""
SELECT order_number, order_date, customer_key, l.product_key, order_quantity, usual_max
FROM lines l JOIN limits m ON l.product_key = m.product_key WHERE order_quantity > usual_max""",
)
