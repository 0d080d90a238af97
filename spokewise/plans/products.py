"""Product performance: units, revenue, profit and markup per product name.

Reports group by the product name as stored, so products sharing a name merge
and a trailing blank makes another name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import exact_percent, to_double
from spokewise.operators import top_n
from spokewise.plans import sql_text as sql
from spokewise.plans.common import asc_first, desc_rounded, period_totals, rounded
from spokewise.plans.datasets import register_views
from spokewise.sources.tables import RetailTables


def top_products_by_units(tables: RetailTables, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most units sold."""
    totals = period_totals(tables, [], ["product_name"])
    best = top_n(totals, [F.col("units").desc_nulls_last(), asc_first("product_name")], n)
    return best.select("product_name", "units", "rank")


def top_products_by_revenue(tables: RetailTables, n: int = 5) -> DataFrame:
    """The first ``n`` product names by revenue (to 3 places), in that order, without a rank."""
    totals = period_totals(tables, [], ["product_name"])
    return (
        totals.orderBy(desc_rounded("revenue", 3), asc_first("product_name"))
        .limit(n)
        .select("product_name", rounded("revenue", 3))
    )


def top_products_by_profit(tables: RetailTables, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most total profit (unrounded)."""
    totals = period_totals(tables, [], ["product_name"])
    best = top_n(totals, [F.col("profit").desc_nulls_last(), asc_first("product_name")], n)
    return best.select("product_name", to_double("profit").alias("profit"), "rank")


def markup_by_product(tables: RetailTables) -> DataFrame:
    """Revenue, cost, profit and markup percent per product name, highest markup first.

    Markup divides profit by cost (not by revenue) and is rounded to 2 places;
    it is NULL when the cost is 0.
    """
    totals = period_totals(tables, [], ["product_name"])
    return totals.select(
        "product_name",
        to_double("revenue").alias("revenue"),
        to_double("cost").alias("cost"),
        to_double("profit").alias("profit"),
        to_double(exact_percent("profit", "cost", 2)).alias("markup_pct"),
    ).orderBy(F.col("markup_pct").desc_nulls_last())


# Ad-hoc question in SQL over the registered priced-lines view.
UNITS_BY_PRODUCT_COLOR_QUERY = """
SELECT product_color, SUM(order_quantity) AS units
FROM priced_lines
GROUP BY product_color
"""


def units_by_product_color(tables: RetailTables, spark: SparkSession | None = None) -> DataFrame:
    """Units per product colour, answered in Spark SQL over the ``priced_lines`` view."""
    register_views(tables)
    return (spark or tables.spark).sql(UNITS_BY_PRODUCT_COLOR_QUERY)


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

TOP_PRODUCTS_BY_UNITS_SQL = sql.statement(
    body="""
SELECT p.product_name, CAST(sum(l.order_quantity) AS BIGINT) AS units,
       CAST(row_number() OVER (ORDER BY sum(l.order_quantity) DESC NULLS LAST, p.product_name ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM lines l JOIN products p ON l.product_key = p.product_key
GROUP BY p.product_name QUALIFY rank <= 10"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = sql.statement(
    body=f"""
SELECT product_name, {sql.money("sum(revenue)", 3)} AS revenue
FROM priced GROUP BY product_name
ORDER BY round(sum(revenue), 3) DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"""
)

TOP_PRODUCTS_BY_PROFIT_SQL = sql.statement(
    body="""
SELECT product_name, CAST(sum(profit) AS DOUBLE) AS profit,
       CAST(row_number() OVER (ORDER BY sum(profit) DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER)
         AS rank
FROM priced GROUP BY product_name QUALIFY rank <= 5"""
)

MARKUP_BY_PRODUCT_SQL = sql.statement(
    body=f"""
SELECT product_name, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(cost) AS DOUBLE) AS cost,
       CAST(sum(profit) AS DOUBLE) AS profit,
       {sql.exact_ratio("100 * sum(profit)", "sum(cost)", 2)} AS markup_pct
FROM priced GROUP BY product_name ORDER BY markup_pct DESC NULLS LAST"""
)

UNITS_BY_PRODUCT_COLOR_SQL = sql.statement(
    body="""
SELECT product_color, CAST(sum(order_quantity) AS BIGINT) AS units FROM priced GROUP BY product_color"""
)
