"""Building blocks for the reference SQL that states what each report returns.

The reference statements are written for DuckDB over the raw tables,
registered as views under their own names. They follow the literal wording of
each report (for example, the as-written reports really join every line with
every priced line of the same customer), so they check the Spark plans,
which compute the same results by other means, independently.
"""

from __future__ import annotations

SHARD_COLUMNS = (
    "order_date, stock_date, order_number, product_key, customer_key, territory_key, order_line_item, order_quantity"
)

# Common table expressions shared by the reference statements.
BASE = f"""shard_rows AS (
  SELECT {SHARD_COLUMNS} FROM order_lines_2015
  UNION ALL SELECT {SHARD_COLUMNS} FROM order_lines_2016
  UNION ALL SELECT {SHARD_COLUMNS} FROM order_lines_2017),
all_rows AS (SELECT DISTINCT * FROM shard_rows),
lines AS (
  SELECT DISTINCT product_key, customer_key, order_date, order_number, order_quantity FROM shard_rows),
territory_lines AS (
  SELECT DISTINCT product_key, customer_key, order_date, order_number, order_quantity, territory_key
  FROM shard_rows),
priced AS (
  SELECT l.product_key, l.customer_key, l.order_date, l.order_number, l.order_quantity,
         p.subcategory_key, p.product_name, p.model_name, p.product_color, p.product_size,
         p.product_style, p.product_price, p.product_cost,
         p.product_price * l.order_quantity AS revenue,
         p.product_cost * l.order_quantity AS cost,
         round((p.product_price - p.product_cost) * l.order_quantity, 4) AS profit
  FROM lines l JOIN products p ON l.product_key = p.product_key),
subcategorized AS (
  SELECT p.*, s.subcategory_name, s.category_key
  FROM priced p JOIN subcategories s ON p.subcategory_key = s.subcategory_key),
categorized AS (
  SELECT p.*, c.category_name
  FROM subcategorized p JOIN categories c ON p.category_key = c.category_key),
region_keys AS (
  SELECT sales_territory_key AS territory_key, region, country, continent FROM territories),
named AS (
  SELECT *, first_name || ' ' || last_name AS full_name FROM customers)"""

# Each left row paired with every priced line of the same customer.
PAIRS = """pairs AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS year,
         CAST(quarter(s.order_date) AS INTEGER) AS quarter,
         CAST(month(s.order_date) AS INTEGER) AS month,
         p.revenue, p.cost, p.profit
  FROM lines s JOIN priced p ON s.customer_key = p.customer_key)"""

CATEGORY_PAIRS = """category_pairs AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS year, p.category_name, p.revenue, p.profit
  FROM lines s JOIN categorized p ON s.customer_key = p.customer_key)"""

SUBCATEGORY_PAIRS = """subcategory_pairs AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS year, p.subcategory_name, p.revenue
  FROM lines s JOIN subcategorized p ON s.customer_key = p.customer_key)"""

REGION_PAIRS = """region_pairs AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS year, r.region, p.revenue
  FROM all_rows s
  JOIN region_keys r ON s.territory_key = r.territory_key
  JOIN priced p ON s.customer_key = p.customer_key)"""

# Each priced line once, in its own period.
BY_LINE = """by_line AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year,
         CAST(quarter(order_date) AS INTEGER) AS quarter,
         CAST(month(order_date) AS INTEGER) AS month,
         revenue, cost, profit
  FROM priced)"""

CATEGORY_BY_LINE = """category_by_line AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, category_name, revenue, profit FROM categorized)"""

SUBCATEGORY_BY_LINE = """subcategory_by_line AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, subcategory_name, revenue FROM subcategorized)"""

REGION_BY_LINE = """region_by_line AS (
  SELECT CAST(year(l.order_date) AS INTEGER) AS year, r.region,
         p.product_price * l.order_quantity AS revenue
  FROM territory_lines l
  JOIN products p ON l.product_key = p.product_key
  JOIN region_keys r ON l.territory_key = r.territory_key)"""


def statement(*ctes: str, body: str) -> str:
    """``WITH <shared CTEs>, <ctes> <body>``."""
    return "WITH " + ",\n".join((BASE, *ctes)) + "\n" + body.strip() + "\n"


def exact_ratio(numerator: str, denominator: str, places: int) -> str:
    """SQL for ``numerator / denominator`` rounded half away from zero, as a double.

    Both operands have at most four decimal places. They are scaled to exact
    integers so that the rounding works on the exact quotient; the result is
    NULL when the denominator is 0.
    """
    a = f"CAST(({numerator}) * 10000 AS HUGEINT)"
    b = f"CAST(({denominator}) * 10000 AS HUGEINT)"
    p = 10**places
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {p} + abs({b})) // NULLIF(2 * abs({b}), 0)) / {p})"


def money(expression: str, places: int) -> str:
    """A decimal rounded half away from zero to ``places`` digits, as a double."""
    return f"CAST(round({expression}, {places}) AS DOUBLE)"
