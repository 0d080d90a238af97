"""Overall sales, time periods and trends.

Reports that attribute revenue to a period accept ``attribution``: ``"line"``
counts each priced line once in its own period; ``"customer"`` reproduces the
original analysis, which joins lines to priced lines on customer alone and so
credits each line with its customer's lifetime revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import exact_percent, exact_ratio, round_half_away, to_double, year
from spokewise.operators import fill_months, previous, priced_totals, ranked, trailing
from spokewise.plans.common import asc_first, desc_rounded, period_totals, rounded
from spokewise.plans import sql_text as sql
from spokewise.plans.datasets import all_rows, dated, sales_lines, shard_columns
from spokewise.sources.tables import RetailTables


def units_by_year(tables: RetailTables) -> DataFrame:
    """Units per calendar year over all distinct shard rows, most units first."""
    rows = all_rows(tables).select(year().alias("year"), "order_quantity")
    return (
        rows.groupBy("year")
        .agg(F.sum("order_quantity").alias("units"))
        .orderBy(F.col("units").desc_nulls_last())
    )


def orders_by_year(tables: RetailTables) -> DataFrame:
    """Distinct order numbers per calendar year of the order date.

    An order with lines in two years counts in both. Distinct orders do not
    depend on the line grain, so the shard rows are reduced to distinct
    (year, order) pairs directly.
    """
    orders = shard_columns(tables, "order_date", "order_number")
    return (
        dated(orders, "year")
        .groupBy("year")
        .agg(F.count_distinct("order_number").alias("order_count"))
    )


def revenue_by_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Revenue per year to 2 places, largest first."""
    totals = period_totals(tables, ["year"], attribution=attribution)
    return totals.select("year", rounded("revenue", 2)).orderBy(F.col("revenue").desc_nulls_last())


def months_ranked_in_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Months of each year ranked by revenue (to 2 places)."""
    totals = period_totals(tables, ["year", "month"], attribution=attribution)
    ranks = ranked(totals, [desc_rounded("revenue", 2), asc_first("month")], within=["year"])
    return ranks.select("month", "year", rounded("revenue", 2), "rank")


def avg_revenue_by_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Mean revenue per line (or per customer pair) and year, to 2 places, largest first."""
    totals = period_totals(tables, ["year"], attribution=attribution)
    mean = to_double(exact_ratio("revenue", "revenue_lines", 2)).alias("avg_revenue")
    return totals.select("year", mean).orderBy(F.col("avg_revenue").desc_nulls_last())


def quarters_ranked_in_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Quarters of each year ranked by revenue (to 3 places)."""
    totals = period_totals(tables, ["year", "quarter"], attribution=attribution)
    ranks = ranked(totals, [desc_rounded("revenue", 3), asc_first("quarter")], within=["year"])
    return ranks.select("year", "quarter", rounded("revenue", 3), "rank")


def revenue_timeline(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Revenue per year to 3 places, in year order."""
    totals = period_totals(tables, ["year"], attribution=attribution)
    return totals.select("year", rounded("revenue", 3)).orderBy(asc_first("year"))


def yoy_growth(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Revenue per year with its growth over the previous year in percent.

    Growth is computed from the unrounded sums and rounded to 2 places; it is
    NULL for the first year and when the previous year had no revenue.
    """
    totals = period_totals(tables, ["year"], attribution=attribution)
    before = previous(F.col("revenue"), [asc_first("year")])
    growth = to_double(exact_percent(F.col("revenue") - before, before, 2)).alias("growth_pct")
    return totals.select("year", rounded("revenue", 3), growth).orderBy(asc_first("year"))


def monthly_moving_avg(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Monthly revenue (whole units) with a three-row moving average within each year.

    Months without sales are absent, so the frame steps over present months;
    the average restarts every year and is not rounded.
    """
    totals = period_totals(tables, ["year", "month"], attribution=attribution)
    monthly = totals.select("year", "month", round_half_away("revenue", 0).alias("revenue"))
    order = [asc_first("month")]
    index = F.row_number().over(Window.partitionBy("year").orderBy(*order))
    moving = F.avg(to_double("revenue")).over(trailing(order, 3, within=["year"]))
    return monthly.select(
        "year",
        "month",
        to_double("revenue").alias("revenue"),
        index.alias("month_index"),
        moving.alias("moving_avg"),
    )


def monthly_change(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Monthly revenue (whole units) and its change from the previous present month.

    The change runs across year ends; it is NULL on the first month.
    """
    totals = period_totals(tables, ["year", "month"], attribution=attribution)
    monthly = totals.select("year", "month", round_half_away("revenue", 0).alias("revenue"))
    change = F.col("revenue") - previous(F.col("revenue"), [asc_first("year"), asc_first("month")])
    return monthly.select(
        "year",
        "month",
        to_double("revenue").alias("revenue"),
        to_double(change).alias("revenue_change"),
    )


def trailing_three_months(tables: RetailTables) -> DataFrame:
    """Monthly revenue over every calendar month with a trailing three-month mean.

    Each priced line counts once in its own month; lines without a date are
    left out. Months without sales between the first and last sale count as
    0, and the mean runs across year ends.
    """
    lines = dated(sales_lines(tables), "year", "month").where(F.col("order_date").isNotNull())
    monthly = priced_totals(tables, lines, ["year", "month"]).select("year", "month", "revenue")
    filled = fill_months(monthly, ["revenue"], F.lit(0).cast("decimal(38,4)"))
    frame = trailing([asc_first("year"), asc_first("month")], 3)
    mean = exact_ratio(F.sum("revenue").over(frame), F.count("revenue").over(frame), 2)
    return filled.select(
        "year",
        "month",
        rounded("revenue", 2),
        to_double(mean).alias("moving_avg"),
    ).orderBy("year", "month")


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.


def _yearly_revenue_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        body=f"""
SELECT year, {sql.money("sum(revenue)", 2)} AS revenue
FROM {source} GROUP BY year ORDER BY revenue DESC NULLS LAST""",
    )


def _months_ranked_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        body=f"""
SELECT month, year, {sql.money("sum(revenue)", 2)} AS revenue,
       CAST(row_number() OVER (PARTITION BY year
            ORDER BY round(sum(revenue), 2) DESC NULLS LAST, month ASC NULLS FIRST) AS INTEGER) AS rank
FROM {source} GROUP BY year, month""",
    )


def _avg_revenue_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        body=f"""
SELECT year, {sql.exact_ratio("sum(revenue)", "count(revenue)", 2)} AS avg_revenue
FROM {source} GROUP BY year ORDER BY avg_revenue DESC NULLS LAST""",
    )


def _quarters_ranked_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        body=f"""
SELECT year, quarter, {sql.money("sum(revenue)", 3)} AS revenue,
       CAST(row_number() OVER (PARTITION BY year
            ORDER BY round(sum(revenue), 3) DESC NULLS LAST, quarter ASC NULLS FIRST) AS INTEGER) AS rank
FROM {source} GROUP BY year, quarter""",
    )


def _timeline_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        body=f"""
SELECT year, {sql.money("sum(revenue)", 3)} AS revenue
FROM {source} GROUP BY year ORDER BY year ASC NULLS FIRST""",
    )


def _growth_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        f"yearly AS (SELECT year, sum(revenue) AS total FROM {source} GROUP BY year)",
        "stepped AS (SELECT year, total, lag(total) OVER (ORDER BY year ASC NULLS FIRST) AS before FROM yearly)",
        body=f"""
SELECT year, {sql.money("total", 3)} AS revenue,
       {sql.exact_ratio("100 * (total - before)", "before", 2)} AS growth_pct
FROM stepped ORDER BY year ASC NULLS FIRST""",
    )


def _moving_avg_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        f"monthly AS (SELECT year, month, round(sum(revenue), 0) AS total FROM {source} GROUP BY year, month)",
        body="""
SELECT year, month, CAST(total AS DOUBLE) AS revenue,
       CAST(row_number() OVER (PARTITION BY year ORDER BY month ASC NULLS FIRST) AS INTEGER) AS month_index,
       avg(CAST(total AS DOUBLE)) OVER (PARTITION BY year ORDER BY month ASC NULLS FIRST
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM monthly""",
    )


def _change_sql(source: str) -> str:
    return sql.statement(
        source_cte(source),
        f"monthly AS (SELECT year, month, round(sum(revenue), 0) AS total FROM {source} GROUP BY year, month)",
        body="""
SELECT year, month, CAST(total AS DOUBLE) AS revenue,
       CAST(total - lag(total) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS DOUBLE)
         AS revenue_change
FROM monthly""",
    )


def source_cte(source: str) -> str:
    return {"pairs": sql.PAIRS, "by_line": sql.BY_LINE}[source]


UNITS_BY_YEAR_SQL = sql.statement(
    body="""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(sum(order_quantity) AS BIGINT) AS units
FROM all_rows GROUP BY 1 ORDER BY units DESC NULLS LAST"""
)

ORDERS_BY_YEAR_SQL = sql.statement(
    body="""
SELECT CAST(year(order_date) AS INTEGER) AS year, count(DISTINCT order_number) AS order_count
FROM lines GROUP BY 1"""
)

REVENUE_BY_YEAR_PAIRED_SQL = _yearly_revenue_sql("pairs")
REVENUE_BY_YEAR_BY_LINE_SQL = _yearly_revenue_sql("by_line")
MONTHS_RANKED_IN_YEAR_PAIRED_SQL = _months_ranked_sql("pairs")
MONTHS_RANKED_IN_YEAR_BY_LINE_SQL = _months_ranked_sql("by_line")
AVG_REVENUE_BY_YEAR_PAIRED_SQL = _avg_revenue_sql("pairs")
AVG_REVENUE_BY_YEAR_BY_LINE_SQL = _avg_revenue_sql("by_line")
QUARTERS_RANKED_IN_YEAR_PAIRED_SQL = _quarters_ranked_sql("pairs")
QUARTERS_RANKED_IN_YEAR_BY_LINE_SQL = _quarters_ranked_sql("by_line")
REVENUE_TIMELINE_PAIRED_SQL = _timeline_sql("pairs")
REVENUE_TIMELINE_BY_LINE_SQL = _timeline_sql("by_line")
YOY_GROWTH_PAIRED_SQL = _growth_sql("pairs")
YOY_GROWTH_BY_LINE_SQL = _growth_sql("by_line")
MONTHLY_MOVING_AVG_PAIRED_SQL = _moving_avg_sql("pairs")
MONTHLY_MOVING_AVG_BY_LINE_SQL = _moving_avg_sql("by_line")
MONTHLY_CHANGE_PAIRED_SQL = _change_sql("pairs")
MONTHLY_CHANGE_BY_LINE_SQL = _change_sql("by_line")

TRAILING_THREE_MONTHS_SQL = sql.statement(
    """monthly AS (
  SELECT make_date(CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER), 1) AS month_start,
         sum(revenue) AS total
  FROM priced WHERE order_date IS NOT NULL GROUP BY 1)""",
    """spine AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
         AS month_start
  FROM monthly)""",
    """filled AS (
  SELECT s.month_start, CASE WHEN m.month_start IS NULL THEN 0 ELSE m.total END AS total
  FROM spine s LEFT JOIN monthly m ON s.month_start = m.month_start)""",
    """framed AS (
  SELECT month_start, total,
         sum(total) OVER w AS frame_total, count(total) OVER w AS frame_count
  FROM filled WINDOW w AS (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))""",
    body=f"""
SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       {sql.money("total", 2)} AS revenue,
       {sql.exact_ratio("frame_total", "frame_count", 2)} AS moving_avg
FROM framed ORDER BY month_start""",
)
