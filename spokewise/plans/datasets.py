"""Derived datasets that the reports build on.

``all_rows``
    every distinct shard row over all columns (the consolidated sales table).
``sales_lines``
    distinct lines at the five-column grain most reports use.
``territory_sales_lines``
    the same with the territory of the sale, a six-column grain.
``priced_lines`` / ``dated_priced_lines`` / ``profit_lines``
    sales lines priced with the product's current price and cost.
``regions``
    territories with their key renamed to match the sales column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import MONEY, line_cost, line_profit, line_revenue, period_columns
from spokewise.operators import LINE_COLUMNS, TERRITORY_LINE_COLUMNS, consolidate, distinct_lines, union_shards
from spokewise.plans import sql_text as sql
from spokewise.sources.tables import RetailTables

PRODUCT_COLUMNS = (
    "subcategory_key",
    "product_name",
    "model_name",
    "product_color",
    "product_size",
    "product_style",
    "product_price",
    "product_cost",
)

PRICED_COLUMNS = (
    "subcategory_key",
    "customer_key",
    "product_name",
    "model_name",
    "product_color",
    "product_size",
    "product_style",
    "product_price",
    "product_cost",
    "order_quantity",
    "revenue",
    "cost",
    "profit",
)


def all_rows(tables: RetailTables) -> DataFrame:
    """Every distinct shard row; copies equal in all columns appear once."""
    written = tables.grain("all_rows")
    return written if written is not None else consolidate(tables.shards)


def sales_lines(tables: RetailTables) -> DataFrame:
    """Distinct (product_key, customer_key, order_date, order_number, order_quantity)."""
    written = tables.grain("sales_lines")
    return written.select(*LINE_COLUMNS) if written is not None else distinct_lines(tables.shards, LINE_COLUMNS)


def territory_sales_lines(tables: RetailTables) -> DataFrame:
    """Distinct sales lines that keep the territory of the sale."""
    written = tables.grain("territory_sales_lines")
    if written is not None:
        return written.select(*TERRITORY_LINE_COLUMNS)
    return distinct_lines(tables.shards, TERRITORY_LINE_COLUMNS)


def shard_columns(tables: RetailTables, *columns: str) -> DataFrame:
    """``columns`` of every shard row, copies included, for results that ignore copies.

    Distinct keys, distinct orders and existence are the same over the raw
    rows and over the consolidated rows, so this reads the written
    consolidated table when there is one.
    """
    written = tables.grain("all_rows")
    if written is not None:
        return written.select(*columns)
    return union_shards([shard.select(*columns) for shard in tables.shards])


SCANNABLE = ("sales", "products", "customers", "subcategories", "categories", "territories")


def scan(tables: RetailTables, table: str) -> DataFrame:
    """A whole base table, as loaded and checked against its declared layout.

    ``sales`` is every row of every shard, copies included, stacked by column
    name; the others are the dimension tables.
    """
    if table not in SCANNABLE:
        raise ValueError(f"table must be one of {SCANNABLE}, not {table!r}")
    if table == "sales":
        return union_shards(tables.shards)
    return getattr(tables, table)


def regions(tables: RetailTables) -> DataFrame:
    """Territories keyed by ``territory_key``, the name the sales use."""
    return tables.territories.select(
        F.col("sales_territory_key").alias("territory_key"), "region", "country", "continent"
    )


def dated(lines: DataFrame, *periods: str) -> DataFrame:
    """``lines`` with calendar period columns (year, quarter, month) of the order date."""
    return lines.select("*", *period_columns(periods))


def with_regions(tables: RetailTables, lines: DataFrame) -> DataFrame:
    """Lines with their region; lines of an unknown or NULL territory drop."""
    return lines.join(tables.small("territories", regions(tables).select("territory_key", "region")), "territory_key")


def dated_priced_lines(tables: RetailTables) -> DataFrame:
    """Every sales line of a known product, priced, with its order date.

    One row per line; equal rows stay separate. Measures are NULL when the
    quantity is NULL.
    """
    products = tables.small("products", tables.products.select("product_key", *PRODUCT_COLUMNS))
    priced = sales_lines(tables).join(products, "product_key")
    return priced.select(
        *PRICED_COLUMNS[:10],
        line_revenue().cast(MONEY).alias("revenue"),
        line_cost().cast(MONEY).alias("cost"),
        line_profit().cast(MONEY).alias("profit"),
        "order_date",
    )


def priced_lines(tables: RetailTables) -> DataFrame:
    """Priced sales lines without their date."""
    return dated_priced_lines(tables).select(*PRICED_COLUMNS)


def profit_lines(tables: RetailTables) -> DataFrame:
    """Priced sales lines with profit but without revenue and cost."""
    return priced_lines(tables).drop("revenue", "cost")


VIEWS = {
    "sales_lines": sales_lines,
    "priced_lines": priced_lines,
    "dated_priced_lines": dated_priced_lines,
    "profit_lines": profit_lines,
    "regions": regions,
    "territory_sales_lines": territory_sales_lines,
}


def register_views(tables: RetailTables) -> list[str]:
    """Register the derived datasets as temporary views for ad-hoc Spark SQL."""
    for name, build in VIEWS.items():
        build(tables).createOrReplaceTempView(name)
    return list(VIEWS)


# Reference SQL (DuckDB) stating what each dataset holds; see ``sql_text``.

_PRICED_SELECT = """subcategory_key, customer_key, product_name, model_name, product_color, product_size,
       product_style, product_price, product_cost, order_quantity,
       CAST(revenue AS DECIMAL(38,4)) AS revenue, CAST(cost AS DECIMAL(38,4)) AS cost,
       CAST(profit AS DECIMAL(38,4)) AS profit"""

ALL_ROWS_SQL = sql.statement(body="SELECT * FROM all_rows")
SCAN_SALES_SQL = sql.statement(body="SELECT * FROM shard_rows")
SCAN_PRODUCTS_SQL = "SELECT * FROM products"
SCAN_CUSTOMERS_SQL = "SELECT * FROM customers"
SCAN_SUBCATEGORIES_SQL = "SELECT * FROM subcategories"
SCAN_CATEGORIES_SQL = "SELECT * FROM categories"
SCAN_TERRITORIES_SQL = "SELECT * FROM territories"
SALES_LINES_SQL = sql.statement(body="SELECT * FROM lines")
TERRITORY_SALES_LINES_SQL = sql.statement(body="SELECT * FROM territory_lines")
REGIONS_SQL = sql.statement(body="SELECT * FROM region_keys")
PRICED_LINES_SQL = sql.statement(body=f"SELECT {_PRICED_SELECT} FROM priced")
DATED_PRICED_LINES_SQL = sql.statement(body=f"SELECT {_PRICED_SELECT}, order_date FROM priced")
PROFIT_LINES_SQL = sql.statement(
    body="""
SELECT subcategory_key, customer_key, product_name, model_name, product_color, product_size,
       product_style, product_price, product_cost, order_quantity, CAST(profit AS DECIMAL(38,4)) AS profit
FROM priced"""
)
