"""Customer activity: who never bought, who bought once, how many customers there are.

Each report reduces the sales to at most one row per customer key before it
meets the customer table, so a customer with a third of all lines costs no
more in the join than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import exact_percent, full_name, to_double
from spokewise.operators import repeat_rows
from spokewise.plans import sql_text as sql
from spokewise.plans.datasets import dated, sales_lines, shard_columns
from spokewise.sources.tables import RetailTables


def _buyer_keys(tables: RetailTables, condition: F.Column | None = None) -> DataFrame:
    """Distinct customer keys of the shard rows (matching ``condition``), NULL keys left out."""
    rows = shard_columns(tables, "customer_key", "order_quantity")
    if condition is not None:
        rows = rows.where(condition)
    return rows.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()


def inactive_customers(tables: RetailTables) -> DataFrame:
    """Every customer with no sales line at all, all customer columns unchanged.

    Existence does not depend on the line grain, so the anti join checks the
    distinct customer keys of the shard rows.
    """
    return tables.customers.join(_buyer_keys(tables), "customer_key", "left_anti")


def _rows_without_quantity(tables: RetailTables) -> DataFrame:
    """Customers left-joined to the sales lines, kept where the joined quantity is NULL.

    A customer without lines keeps one row; a customer with lines keeps one
    row per line whose quantity is NULL. Lines are counted per customer first
    and the kept rows are rebuilt from the counts.
    """
    per_customer = (
        sales_lines(tables)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.count_if(F.col("order_quantity").isNull()).alias("missing"))
    )
    joined = tables.customers.select("customer_key", full_name().alias("full_name")).join(
        per_customer, "customer_key", "left"
    )
    kept = F.coalesce(F.col("missing"), F.lit(1))
    return joined.where(kept > 0).select("full_name", kept.alias("kept"))


def inactive_customer_names(tables: RetailTables) -> DataFrame:
    """Names of customers without a counted order, one row per joined row, not deduplicated."""
    rows = _rows_without_quantity(tables).select("full_name", F.lit(None).cast("int").alias("order_quantity"), "kept")
    return repeat_rows(rows, "kept")


def inactive_customer_count(tables: RetailTables) -> DataFrame:
    """Number of named rows among customers without a counted order."""
    rows = _rows_without_quantity(tables)
    named = F.when(F.col("full_name").isNotNull(), F.col("kept")).otherwise(0)
    return rows.agg(F.coalesce(F.sum(named), F.lit(0)).cast("long").alias("customer_count"))


def customer_count(tables: RetailTables) -> DataFrame:
    """Number of customers with a full name; namesakes each count."""
    return tables.customers.agg(F.count(full_name()).alias("customer_count"))


def _single_unit_buyers(tables: RetailTables) -> DataFrame:
    keys = _buyer_keys(tables, F.col("order_quantity") == 1)
    return tables.customers.join(keys, "customer_key", "left_semi").select(full_name().alias("full_name"))


def single_unit_buyers(tables: RetailTables) -> DataFrame:
    """Distinct names of customers with at least one line of quantity 1.

    The original analysis reads "only one order" this way; repeat buyers
    qualify. ``single_order_customers`` counts distinct orders instead.
    """
    return _single_unit_buyers(tables).distinct().select("full_name", F.lit(1).alias("order_quantity"))


def single_unit_buyer_count(tables: RetailTables) -> DataFrame:
    """Number of distinct non-NULL names with a line of quantity 1."""
    return _single_unit_buyers(tables).agg(F.count_distinct("full_name").alias("customer_count"))


def repeat_customers_by_year(tables: RetailTables) -> DataFrame:
    """Per year: buying customers, those with two or more distinct orders, and their share.

    Customers are counted by key (NULL keys left out) and orders by order
    number, in the calendar year of the order date; a NULL date is a year of
    its own. Copies of a row change nothing, so the shard rows are used as they
    are. The distinct count is planned as an aggregate over (year, customer,
    order) first, so a customer with very many orders spreads over many tasks.
    """
    rows = shard_columns(tables, "customer_key", "order_date", "order_number")
    orders = (
        dated(rows.where(F.col("customer_key").isNotNull()), "year")
        .groupBy("year", "customer_key")
        .agg(F.count_distinct("order_number").alias("orders"))
    )
    counts = orders.groupBy("year").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    )
    return counts.select(
        "year",
        "buyers",
        "repeat_buyers",
        to_double(exact_percent("repeat_buyers", "buyers", 2)).alias("repeat_pct"),
    ).orderBy(F.col("year").asc_nulls_first())


def _single_order_keys(tables: RetailTables) -> DataFrame:
    """Customer keys with exactly one distinct order number over all years.

    One distinct value means the smallest and largest order numbers are equal,
    which a plain min/max aggregation finds with map-side partial aggregation
    and no distinct shuffle.
    """
    rows = shard_columns(tables, "customer_key", "order_number")
    return (
        rows.where(F.col("customer_key").isNotNull() & F.col("order_number").isNotNull())
        .groupBy("customer_key")
        .agg(F.min("order_number").alias("first"), F.max("order_number").alias("last"))
        .where(F.col("first") == F.col("last"))
        .select("customer_key")
    )


def single_order_customers(tables: RetailTables) -> DataFrame:
    """Customers who placed exactly one distinct order, with their full name."""
    return tables.customers.join(_single_order_keys(tables), "customer_key", "left_semi").select(
        "customer_key", full_name().alias("full_name")
    )


def single_order_customer_count(tables: RetailTables) -> DataFrame:
    """Number of customers who placed exactly one distinct order."""
    return single_order_customers(tables).agg(F.count(F.lit(1)).alias("customer_count"))


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

INACTIVE_CUSTOMERS_SQL = sql.statement(
    body="""
SELECT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.customer_key = c.customer_key)"""
)

_NO_QUANTITY = """no_quantity AS (
  SELECT c.full_name, l.order_quantity
  FROM named c LEFT JOIN lines l ON c.customer_key = l.customer_key
  WHERE l.order_quantity IS NULL)"""

INACTIVE_CUSTOMER_NAMES_SQL = sql.statement(_NO_QUANTITY, body="SELECT full_name, order_quantity FROM no_quantity")

INACTIVE_CUSTOMER_COUNT_SQL = sql.statement(
    _NO_QUANTITY, body="SELECT count(full_name) AS customer_count FROM no_quantity"
)

CUSTOMER_COUNT_SQL = sql.statement(body="SELECT count(first_name || ' ' || last_name) AS customer_count FROM customers")

_ONE_UNIT = """one_unit AS (
  SELECT DISTINCT c.full_name, l.order_quantity
  FROM named c LEFT JOIN lines l ON c.customer_key = l.customer_key
  WHERE l.order_quantity = 1)"""

SINGLE_UNIT_BUYERS_SQL = sql.statement(_ONE_UNIT, body="SELECT full_name, order_quantity FROM one_unit")

SINGLE_UNIT_BUYER_COUNT_SQL = sql.statement(
    _ONE_UNIT, body="SELECT count(DISTINCT full_name) AS customer_count FROM one_unit"
)

_ONE_ORDER = """one_order AS (
  SELECT c.customer_key, c.full_name
  FROM named c
  JOIN (SELECT customer_key FROM lines GROUP BY customer_key HAVING count(DISTINCT order_number) = 1) o
    ON c.customer_key = o.customer_key)"""

SINGLE_ORDER_CUSTOMERS_SQL = sql.statement(_ONE_ORDER, body="SELECT customer_key, full_name FROM one_order")

SINGLE_ORDER_CUSTOMER_COUNT_SQL = sql.statement(_ONE_ORDER, body="SELECT count(*) AS customer_count FROM one_order")

REPEAT_CUSTOMERS_BY_YEAR_SQL = sql.statement(
    """per_customer AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_key, count(DISTINCT order_number) AS orders
  FROM shard_rows WHERE customer_key IS NOT NULL GROUP BY 1, 2)""",
    body=f"""
SELECT year, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       {sql.exact_ratio("100 * count(*) FILTER (WHERE orders >= 2)", "count(*)", 2)} AS repeat_pct
FROM per_customer GROUP BY year ORDER BY year NULLS FIRST""",
)
