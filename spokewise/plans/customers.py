"""Customer rankings, income and profitability.

Customers grow with the data, so they are never broadcast. Sales are summed
per customer key before they meet the customer table; the join then sees one
row per customer (and year), however skewed the buying is.

Reports that group by ``full_name`` merge namesakes, as the original analysis
does; the ``*_by_key`` variants keep customers apart by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import full_name
from spokewise.operators import priced_totals, top_n
from spokewise.plans import sql_text as sql
from spokewise.plans.common import asc_first, customer_names, desc_rounded, rounded
from spokewise.plans.datasets import dated, sales_lines, shard_columns
from spokewise.sources.tables import RetailTables


def _units_per_customer_year(tables: RetailTables) -> DataFrame:
    return (
        dated(sales_lines(tables), "year")
        .groupBy("customer_key", "year")
        .agg(F.sum("order_quantity").alias("units"))
        .join(customer_names(tables), "customer_key")
    )


def _priced_per_customer(tables: RetailTables) -> DataFrame:
    return priced_totals(tables, sales_lines(tables), ["customer_key"]).join(customer_names(tables), "customer_key")


def top_customers_by_units(tables: RetailTables, n: int = 3) -> DataFrame:
    """The ``n`` customer names with the most units in each year (namesakes merged)."""
    per_name = _units_per_customer_year(tables).groupBy("full_name", "year").agg(F.sum("units").alias("units"))
    best = top_n(per_name, [F.col("units").desc_nulls_last(), asc_first("full_name")], n, within=["year"])
    return best.select("full_name", "year", "units", "rank")


def top_customers_by_units_by_key(tables: RetailTables, n: int = 3) -> DataFrame:
    """The ``n`` customers with the most units in each year, apart by key."""
    per_key = _units_per_customer_year(tables)
    best = top_n(per_key, [F.col("units").desc_nulls_last(), asc_first("customer_key")], n, within=["year"])
    return best.select("customer_key", "full_name", "year", "units", "rank")


def top_customers_by_revenue(tables: RetailTables, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the most revenue (to 3 places), namesakes merged."""
    per_name = _priced_per_customer(tables).groupBy("full_name").agg(F.sum("revenue").alias("revenue"))
    best = top_n(per_name, [desc_rounded("revenue", 3), asc_first("full_name")], n)
    return best.select("full_name", rounded("revenue", 3), "rank")


def top_customers_by_revenue_by_key(tables: RetailTables, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most revenue (to 3 places), apart by key."""
    best = top_n(_priced_per_customer(tables), [desc_rounded("revenue", 3), asc_first("customer_key")], n)
    return best.select("customer_key", "full_name", rounded("revenue", 3), "rank")


def customer_profitability(tables: RetailTables) -> DataFrame:
    """Units and profit (to 3 places) of every customer name with priced lines, most profit first."""
    per_name = (
        _priced_per_customer(tables)
        .groupBy("full_name")
        .agg(F.sum("units").alias("units"), F.sum("profit").alias("profit"))
    )
    return per_name.select("full_name", "units", rounded("profit", 3)).orderBy(F.col("profit").desc_nulls_last())


def customer_profitability_by_key(tables: RetailTables) -> DataFrame:
    """Units and profit (to 3 places) of every customer with priced lines, most profit first."""
    return (
        _priced_per_customer(tables)
        .select("customer_key", "full_name", "units", rounded("profit", 3))
        .orderBy(F.col("profit").desc_nulls_last())
    )


def customers_by_income_asc(tables: RetailTables, n: int = 10) -> DataFrame:
    """The ``n`` customers first in ascending income order, NULL incomes first.

    The original analysis lists these under "highest income"; its ascending
    sort makes them the lowest earners. ``highest_income_customers`` answers
    the question as asked.
    """
    people = tables.customers.select("customer_key", full_name().alias("full_name"), "gender", "annual_income")
    best = top_n(people, [F.col("annual_income").asc_nulls_first(), asc_first("customer_key")], n)
    return best.select("full_name", "gender", "annual_income", "rank")


def highest_income_customers(tables: RetailTables, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest annual income, NULL incomes last."""
    people = tables.customers.select("customer_key", full_name().alias("full_name"), "gender", "annual_income")
    best = top_n(people, [F.col("annual_income").desc_nulls_last(), asc_first("customer_key")], n)
    return best.select("customer_key", "full_name", "gender", "annual_income", "rank")


def income_revenue_overlap(tables: RetailTables, n: int = 10) -> DataFrame:
    """Whether each of the ``n`` highest earners is also one of the ``n`` biggest buyers.

    Buyers are ranked by revenue per customer key (to 3 places) over all
    priced lines with a customer key.
    """
    earners = top_n(
        tables.customers.select("customer_key", "annual_income"),
        [F.col("annual_income").desc_nulls_last(), asc_first("customer_key")],
        n,
    )
    lines = sales_lines(tables).where(F.col("customer_key").isNotNull())
    buyers = top_n(
        priced_totals(tables, lines, ["customer_key"]),
        [desc_rounded("revenue", 3), asc_first("customer_key")],
        n,
        name="buyer_rank",
    ).select("customer_key", F.lit(True).alias("is_top_buyer"))
    return earners.join(buyers, "customer_key", "left").select(
        "customer_key", "annual_income", "rank", F.coalesce("is_top_buyer", F.lit(False)).alias("is_top_buyer")
    )


def top_customers_by_orders(tables: RetailTables, n: int = 3) -> DataFrame:
    """The ``n`` customers with the most distinct orders in each year.

    Distinct orders do not depend on the line grain, so shard rows are reduced
    to distinct (customer, year, order) directly.
    """
    orders = shard_columns(tables, "customer_key", "order_date", "order_number")
    per_key = (
        dated(orders, "year")
        .groupBy("customer_key", "year")
        .agg(F.count_distinct("order_number").alias("order_count"))
        .join(customer_names(tables), "customer_key")
    )
    best = top_n(per_key, [F.col("order_count").desc_nulls_last(), asc_first("customer_key")], n, within=["year"])
    return best.select("customer_key", "full_name", "year", "order_count", "rank")


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

TOP_CUSTOMERS_BY_UNITS_SQL = sql.statement(
    """per_name AS (
  SELECT c.full_name, CAST(year(l.order_date) AS INTEGER) AS year, CAST(sum(l.order_quantity) AS BIGINT) AS units
  FROM lines l JOIN named c ON l.customer_key = c.customer_key
  GROUP BY 1, 2)""",
    body="""
SELECT full_name, year, units,
       CAST(row_number() OVER (PARTITION BY year ORDER BY units DESC NULLS LAST, full_name ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM per_name QUALIFY rank <= 3""",
)

TOP_CUSTOMERS_BY_UNITS_BY_KEY_SQL = sql.statement(
    """per_key AS (
  SELECT c.customer_key, c.full_name, CAST(year(l.order_date) AS INTEGER) AS year,
         CAST(sum(l.order_quantity) AS BIGINT) AS units
  FROM lines l JOIN named c ON l.customer_key = c.customer_key
  GROUP BY 1, 2, 3)""",
    body="""
SELECT customer_key, full_name, year, units,
       CAST(row_number() OVER (PARTITION BY year ORDER BY units DESC NULLS LAST, customer_key ASC)
            AS INTEGER) AS rank
FROM per_key QUALIFY rank <= 3""",
)

TOP_CUSTOMERS_BY_REVENUE_SQL = sql.statement(
    body=f"""
SELECT c.full_name, {sql.money("sum(p.revenue)", 3)} AS revenue,
       CAST(row_number() OVER (ORDER BY round(sum(p.revenue), 3) DESC NULLS LAST, c.full_name ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM priced p JOIN named c ON p.customer_key = c.customer_key
GROUP BY c.full_name QUALIFY rank <= 10"""
)

TOP_CUSTOMERS_BY_REVENUE_BY_KEY_SQL = sql.statement(
    body=f"""
SELECT c.customer_key, c.full_name, {sql.money("sum(p.revenue)", 3)} AS revenue,
       CAST(row_number() OVER (ORDER BY round(sum(p.revenue), 3) DESC NULLS LAST, c.customer_key ASC)
            AS INTEGER) AS rank
FROM priced p JOIN named c ON p.customer_key = c.customer_key
GROUP BY c.customer_key, c.full_name QUALIFY rank <= 10"""
)

CUSTOMER_PROFITABILITY_SQL = sql.statement(
    body=f"""
SELECT c.full_name, CAST(sum(p.order_quantity) AS BIGINT) AS units, {sql.money("sum(p.profit)", 3)} AS profit
FROM priced p JOIN named c ON p.customer_key = c.customer_key
GROUP BY c.full_name ORDER BY profit DESC NULLS LAST"""
)

CUSTOMER_PROFITABILITY_BY_KEY_SQL = sql.statement(
    body=f"""
SELECT c.customer_key, c.full_name, CAST(sum(p.order_quantity) AS BIGINT) AS units,
       {sql.money("sum(p.profit)", 3)} AS profit
FROM priced p JOIN named c ON p.customer_key = c.customer_key
GROUP BY c.customer_key, c.full_name ORDER BY profit DESC NULLS LAST"""
)

CUSTOMERS_BY_INCOME_ASC_SQL = sql.statement(
    body="""
SELECT full_name, gender, annual_income,
       CAST(row_number() OVER (ORDER BY annual_income ASC NULLS FIRST, customer_key ASC) AS INTEGER) AS rank
FROM named QUALIFY rank <= 10"""
)

HIGHEST_INCOME_CUSTOMERS_SQL = sql.statement(
    body="""
SELECT customer_key, full_name, gender, annual_income,
       CAST(row_number() OVER (ORDER BY annual_income DESC NULLS LAST, customer_key ASC) AS INTEGER) AS rank
FROM named QUALIFY rank <= 10"""
)

INCOME_REVENUE_OVERLAP_SQL = sql.statement(
    """earners AS (
  SELECT customer_key, annual_income,
         CAST(row_number() OVER (ORDER BY annual_income DESC NULLS LAST, customer_key ASC) AS INTEGER) AS rank
  FROM customers QUALIFY rank <= 10)""",
    """buyers AS (
  SELECT customer_key FROM priced WHERE customer_key IS NOT NULL GROUP BY customer_key
  QUALIFY row_number() OVER (ORDER BY round(sum(revenue), 3) DESC NULLS LAST, customer_key ASC) <= 10)""",
    body="""
SELECT e.customer_key, e.annual_income, e.rank, b.customer_key IS NOT NULL AS is_top_buyer
FROM earners e LEFT JOIN buyers b ON e.customer_key = b.customer_key""",
)

TOP_CUSTOMERS_BY_ORDERS_SQL = sql.statement(
    """per_key AS (
  SELECT c.customer_key, c.full_name, CAST(year(l.order_date) AS INTEGER) AS year,
         count(DISTINCT l.order_number) AS order_count
  FROM lines l JOIN named c ON l.customer_key = c.customer_key
  GROUP BY 1, 2, 3)""",
    body="""
SELECT customer_key, full_name, year, order_count,
       CAST(row_number() OVER (PARTITION BY year ORDER BY order_count DESC, customer_key ASC) AS INTEGER) AS rank
FROM per_key QUALIFY rank <= 3""",
)
