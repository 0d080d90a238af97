"""Who buys: income bands, new and returning customers, regions over the years, and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import MONEY, exact_percent, exact_ratio, to_double
from spokewise.plans import sql_text as sql
from spokewise.plans.common import growth_over_prior_year, rounded
from spokewise.plans.datasets import dated, dated_priced_lines, sales_lines, shard_columns, with_regions
from spokewise.sources.tables import RetailTables

INCOME_BAND = 10_000


def revenue_by_income_band(tables: RetailTables) -> DataFrame:
    """Customers, buyers and revenue per band of annual income; unknown incomes form a band of their own.

    Lines are summed per customer before they meet the customer table.
    """
    lines = dated_priced_lines(tables).where("customer_key is not null")
    bought = lines.groupBy("customer_key").agg(F.sum("revenue").alias("revenue"))
    band = F.col("annual_income") - F.pmod("annual_income", F.lit(INCOME_BAND))
    customers = tables.customers.select("customer_key", band.cast("long").alias("income_from"))
    joined = customers.join(bought.withColumn("buys", F.lit(1)), "customer_key", "left")
    bands = joined.groupBy("income_from").agg(
        F.count("*").alias("customer_count"),
        F.count("buys").alias("buyer_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    each = to_double(exact_ratio("revenue", "customer_count", 2)).alias("revenue_per_customer")
    return bands.select("income_from", "customer_count", "buyer_count", rounded("revenue", 3), each)


def new_and_returning_revenue(tables: RetailTables) -> DataFrame:
    """Each year's revenue by customers in their first year, customers of earlier years, and unknown customers."""
    lines = dated(sales_lines(tables).where("order_date is not null"), "year")
    units = lines.groupBy("customer_key", "year", "product_key").agg(F.sum("order_quantity").alias("units"))
    first = units.where("customer_key is not null").groupBy("customer_key").agg(F.min("year").alias("first_year"))
    products = tables.small("products", tables.products.select("product_key", "product_price"))
    kind = F.when(F.col("customer_key").isNull(), "unknown").when(F.col("year") == F.col("first_year"), "new").otherwise("returning")
    bought = units.join(products, "product_key").join(first, "customer_key", "left").withColumn("customer_type", kind)
    totals = bought.groupBy("year", "customer_type").agg(
        F.count_distinct("customer_key").alias("customer_count"),
        F.coalesce(F.sum(F.col("product_price") * F.col("units")), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    of_year = F.sum("revenue").over(Window.partitionBy("year"))
    share = to_double(exact_percent("revenue", of_year, 2)).alias("revenue_pct")
    return totals.select("year", "customer_type", "customer_count", F.col("revenue"), share).withColumn("revenue", rounded("revenue", 3))


def customer_base_by_region_and_year(tables: RetailTables) -> DataFrame:
    """Customers per region and year with their growth, and how many of them have their home there.

    A customer's home is the region with most of the customer's orders of the
    year, of equal ones the first by name.
    """
    rows = dated(shard_columns(tables, "territory_key", "customer_key", "order_date", "order_number").where("order_date is not null"), "year")
    orders = with_regions(tables, rows.select("territory_key", "customer_key", "year", "order_number").distinct())
    buyers = orders.groupBy("region", "year", "customer_key").agg(F.count_distinct("order_number").alias("orders"))
    known = buyers.join(tables.customers.select("customer_key").distinct(), "customer_key")
    place = F.row_number().over(Window.partitionBy("customer_key", "year").orderBy(F.desc("orders"), "region"))
    counted = known.withColumn("home", (place == 1).cast("int")).groupBy("region", "year").agg(F.count("*").alias("customer_count"), F.sum("home").alias("home_count"))
    growth = growth_over_prior_year("customer_count", ["region"]).alias("growth_pct")
    return counted.select("region", "year", "customer_count", growth, "home_count")


def products_bought_together(tables: RetailTables) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance they meet.

    An order holds each product once, so its pairs are bounded by the product
    table. They are formed and counted within a task before the shuffle. Rows
    without an order number belong to no order.
    """
    known = tables.small("products", tables.products.select("product_key"))
    items = shard_columns(tables, "order_number", "product_key").where("order_number is not null").join(known, "product_key")
    baskets = items.groupBy("order_number").agg(F.collect_set("product_key").alias("products"))
    first = baskets.select("products", F.explode("products").alias("product_a"))
    pairs = first.select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("order_count"))
    holding = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    of = lambda side: tables.small("products", holding.select(F.col("product").alias(f"product_{side}"), F.col("baskets").cast("double").alias(side)))
    all_baskets = baskets.count()
    return together.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a",
        "product_b",
        "order_count",
        (100 * F.col("order_count") / F.col("a")).alias("pct_of_a"),
        (100 * F.col("order_count") / F.col("b")).alias("pct_of_b"),
        (F.col("order_count") * F.lit(float(all_baskets)) / (F.col("a") * F.col("b"))).alias("lift"),
    )


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

REVENUE_BY_INCOME_BAND_SQL = sql.statement(
    "bought AS (SELECT customer_key, sum(revenue) AS revenue FROM priced GROUP BY 1)",
    body=f"""
SELECT CAST(floor(c.annual_income / 10000) * 10000 AS BIGINT) AS income_from, count(*) AS customer_count,
       count(b.customer_key) AS buyer_count, {sql.money("coalesce(sum(b.revenue), 0)", 3)} AS revenue,
       {sql.exact_ratio("coalesce(sum(b.revenue), 0)", "count(*)", 2)} AS revenue_per_customer
FROM customers c LEFT JOIN bought b ON c.customer_key = b.customer_key GROUP BY 1""",
)

NEW_AND_RETURNING_REVENUE_SQL = sql.statement(
    "firsts AS (SELECT customer_key, min(year(order_date)) AS first_year FROM lines WHERE order_date IS NOT NULL GROUP BY 1)",
    """typed AS (
  SELECT CAST(year(p.order_date) AS INTEGER) AS year, p.customer_key, p.revenue,
         CASE WHEN p.customer_key IS NULL THEN 'unknown' WHEN year(p.order_date) = f.first_year THEN 'new' ELSE 'returning' END AS customer_type
  FROM priced p LEFT JOIN firsts f ON p.customer_key = f.customer_key WHERE p.order_date IS NOT NULL)""",
    "totals AS (SELECT year, customer_type, count(DISTINCT customer_key) AS customer_count, coalesce(sum(revenue), 0) AS revenue FROM typed GROUP BY 1, 2)",
    "years AS (SELECT year, sum(revenue) AS whole FROM totals GROUP BY 1)",
    body=f"""
SELECT t.year, customer_type, customer_count, {sql.money("t.revenue", 3)} AS revenue,
       {sql.exact_ratio("100 * t.revenue", "whole", 2)} AS revenue_pct
FROM totals t JOIN years y ON t.year = y.year""",
)

CUSTOMER_BASE_BY_REGION_AND_YEAR_SQL = sql.statement(
    """buyers AS (
  SELECT r.region, CAST(year(s.order_date) AS INTEGER) AS year, s.customer_key, count(DISTINCT s.order_number) AS orders
  FROM shard_rows s JOIN region_keys r ON s.territory_key = r.territory_key
  WHERE s.order_date IS NOT NULL AND s.customer_key IN (SELECT customer_key FROM customers) GROUP BY 1, 2, 3)""",
    "placed AS (SELECT *, row_number() OVER (PARTITION BY customer_key, year ORDER BY orders DESC, region) AS place FROM buyers)",
    "counted AS (SELECT region, year, count(*) AS customer_count, count(*) FILTER (place = 1) AS home_count FROM placed GROUP BY 1, 2)",
    body=f"""
SELECT c.region, c.year, c.customer_count, {sql.exact_ratio("100 * (c.customer_count - b.customer_count)", "b.customer_count", 2)} AS growth_pct, c.home_count
FROM counted c LEFT JOIN counted b ON c.region = b.region AND c.year = b.year + 1""",
)

PRODUCTS_BOUGHT_TOGETHER_SQL = sql.statement(
    "items AS (SELECT DISTINCT order_number, product_key FROM shard_rows WHERE product_key IN (SELECT product_key FROM products))",
    "holding AS (SELECT product_key, count(*) AS n FROM items GROUP BY 1)",
    body="""
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS order_count,
       100.0::DOUBLE * count(*) / any_value(x.n) AS pct_of_a, 100.0::DOUBLE * count(*) / any_value(y.n) AS pct_of_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_number) FROM items) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
JOIN holding x ON x.product_key = a.product_key JOIN holding y ON y.product_key = b.product_key
GROUP BY 1, 2""",
)
