"""Profitability: profit by category and year, profit bands and markup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import MONEY, exact_percent, line_profit, ratio_double, to_double
from spokewise.operators import priced_totals, ranked, repeat_rows
from spokewise.plans import sql_text as sql
from spokewise.plans.common import asc_first, desc_rounded, period_totals, rounded
from spokewise.plans.datasets import dated_priced_lines, priced_lines, sales_lines
from spokewise.sources.tables import RetailTables

ABOVE, BELOW = "Above Average", "Below Average"


def profit_by_category(tables: RetailTables) -> DataFrame:
    """Profit per category (to 3 places), ranked over all categories."""
    totals = period_totals(tables, [], ["category_name"])
    ranks = ranked(totals, [desc_rounded("profit", 3), asc_first("category_name")])
    return ranks.select("category_name", rounded("profit", 3), "rank")


def profit_by_subcategory(tables: RetailTables) -> DataFrame:
    """Profit per subcategory (to 3 places), ranked within its category."""
    totals = period_totals(tables, [], ["category_name", "subcategory_name"])
    ranks = ranked(totals, [desc_rounded("profit", 3), asc_first("subcategory_name")], within=["category_name"])
    return ranks.select("category_name", "subcategory_name", rounded("profit", 3), "rank")


def profit_years_in_category(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Years ranked by profit (to 3 places) within each category."""
    totals = period_totals(tables, ["year"], ["category_name"], attribution)
    ranks = ranked(totals, [desc_rounded("profit", 3), asc_first("year")], within=["category_name"])
    return ranks.select("year", "category_name", rounded("profit", 3), "rank")


def profit_by_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Cost and profit per year, each to 3 places."""
    totals = period_totals(tables, ["year"], attribution=attribution)
    return totals.select("year", rounded("cost", 3), rounded("profit", 3))


def markup_by_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Cost, profit and markup percent per year, most profit first.

    The markup divides the rounded profit by the rounded cost and is rounded
    to 3 places; NULL when the cost is 0.
    """
    totals = period_totals(tables, ["year"], attribution=attribution)
    cost, profit = F.round("cost", 3), F.round("profit", 3)
    return totals.select(
        "year",
        to_double(cost).alias("cost"),
        to_double(profit).alias("profit"),
        to_double(exact_percent(profit, cost, 3)).alias("markup_pct"),
    ).orderBy(F.col("profit").desc_nulls_last())


def margin_by_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Revenue, profit and gross margin percent per year, in year order.

    The margin is 100 × profit ÷ revenue from the unrounded sums, rounded to 2
    places; NULL when the revenue is 0. It complements the markup, which
    divides by cost.
    """
    totals = period_totals(tables, ["year"], attribution=attribution)
    return totals.select(
        "year",
        rounded("revenue", 3),
        rounded("profit", 3),
        to_double(exact_percent("profit", "revenue", 2)).alias("margin_pct"),
    ).orderBy(asc_first("year"))


def margin_by_category(tables: RetailTables) -> DataFrame:
    """Revenue, profit and gross margin percent per category, ranked by profit.

    Each priced line counts once. The rank orders categories by profit to 3
    places, as the category profit ranking does, so the margin reads beside it:
    a category can lead on profit while earning less on each unit of revenue.
    The margin is 100 × profit ÷ revenue from the unrounded sums, rounded to 2
    places; NULL when the revenue is 0.
    """
    totals = period_totals(tables, [], ["category_name"])
    ranks = ranked(totals, [desc_rounded("profit", 3), asc_first("category_name")])
    return ranks.select(
        "category_name",
        rounded("revenue", 3),
        rounded("profit", 3),
        to_double(exact_percent("profit", "revenue", 2)).alias("margin_pct"),
        "rank",
    ).orderBy("rank")


def _profit_stats(tables: RetailTables) -> DataFrame:
    """One row: total profit of all priced lines and the number with a known profit."""
    return priced_totals(tables, sales_lines(tables), []).select("profit", "profit_lines")


def avg_line_profit(tables: RetailTables) -> DataFrame:
    """Mean profit of a priced line (unrounded); one row, NULL without lines."""
    return _profit_stats(tables).select(ratio_double("profit", "profit_lines").alias("avg_profit"))


def _band(profit: Column, stats: Column) -> Column:
    """Above the mean when ``profit * lines > total``: an exact test without dividing."""
    above = profit.cast(MONEY) * stats["profit_lines"] > stats["profit"]
    return F.when(above, F.lit(ABOVE)).otherwise(F.lit(BELOW))


def profit_band_lines(tables: RetailTables) -> DataFrame:
    """Every priced line with its profit, the mean line profit and its band.

    The mean comes from a scalar subquery over the same lines, evaluated once
    and attached to every row; a NULL profit or one equal to the mean is
    below average.
    """
    stats = _profit_stats(tables).select(F.struct("profit", "profit_lines").alias("s")).scalar()
    lines = priced_lines(tables)
    return lines.select(
        "product_name",
        to_double("profit").alias("profit"),
        ratio_double(stats["profit"], stats["profit_lines"]).alias("avg_profit"),
        _band(F.col("profit"), stats).alias("band"),
    )


def profit_band_counts(tables: RetailTables) -> DataFrame:
    """Number of named priced lines above and below the mean line profit.

    A line's profit depends only on its product and quantity, so lines are
    counted per (product, quantity) first and banded afterwards.
    """
    stats = _profit_stats(tables).select(F.struct("profit", "profit_lines").alias("s")).scalar()
    per_quantity = sales_lines(tables).groupBy("product_key", "order_quantity").agg(F.count(F.lit(1)).alias("lines"))
    products = tables.small("products", tables.products.select("product_key", "product_name", "product_price", "product_cost"))
    banded = per_quantity.join(products, "product_key").select(
        _band(line_profit(), stats).alias("band"),
        F.when(F.col("product_name").isNotNull(), F.col("lines")).otherwise(0).alias("lines"),
    )
    return (
        banded.groupBy("band")
        .agg(F.sum("lines").alias("line_count"))
        .orderBy(F.col("line_count").desc_nulls_last())
    )


# Most equal lines that the list of markups places together.
EQUAL_LINES = 10_000


def line_markup(tables: RetailTables) -> DataFrame:
    """Revenue, cost, profit and markup percent of every priced line, highest markup first.

    Lines with the same product and quantity look the same here. They are counted, only
    the counts are sorted, and each count then becomes its lines again. The lines of a
    best-selling product are spread over several tasks.
    """
    measures = ("revenue", "cost", "profit")
    counted = (
        dated_priced_lines(tables)
        .groupBy("product_name", "product_price", "product_cost", "order_quantity")
        .agg(*[F.max(m).alias(m) for m in measures], F.count("*").alias("lines"))
    )
    marked = counted.select(
        "product_name",
        *[to_double(m).alias(m) for m in measures],
        to_double(exact_percent("profit", "cost", 2)).alias("markup_pct"),
        "lines",
    )
    order = [F.col("markup_pct").desc_nulls_last(), F.col("product_name"), F.col("revenue")]
    return repeat_rows(marked, "lines", EQUAL_LINES, order)


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

PROFIT_BY_CATEGORY_SQL = sql.statement(
    body=f"""
SELECT category_name, {sql.money("sum(profit)", 3)} AS profit,
       CAST(row_number() OVER (ORDER BY round(sum(profit), 3) DESC NULLS LAST, category_name ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM categorized GROUP BY category_name"""
)

PROFIT_BY_SUBCATEGORY_SQL = sql.statement(
    body=f"""
SELECT category_name, subcategory_name, {sql.money("sum(profit)", 3)} AS profit,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY round(sum(profit), 3) DESC NULLS LAST,
            subcategory_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM categorized GROUP BY category_name, subcategory_name"""
)


def _profit_years_sql(cte: str, source: str) -> str:
    return sql.statement(
        cte,
        body=f"""
SELECT year, category_name, {sql.money("sum(profit)", 3)} AS profit,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY round(sum(profit), 3) DESC NULLS LAST,
            year ASC NULLS FIRST) AS INTEGER) AS rank
FROM {source} GROUP BY year, category_name""",
    )


def _profit_by_year_sql(cte: str, source: str) -> str:
    return sql.statement(
        cte,
        body=f"""
SELECT year, {sql.money("sum(cost)", 3)} AS cost, {sql.money("sum(profit)", 3)} AS profit
FROM {source} GROUP BY year""",
    )


def _markup_by_year_sql(cte: str, source: str) -> str:
    return sql.statement(
        cte,
        f"yearly AS (SELECT year, round(sum(cost), 3) AS cost, round(sum(profit), 3) AS profit "
        f"FROM {source} GROUP BY year)",
        body=f"""
SELECT year, CAST(cost AS DOUBLE) AS cost, CAST(profit AS DOUBLE) AS profit,
       {sql.exact_ratio("100 * profit", "cost", 3)} AS markup_pct
FROM yearly ORDER BY profit DESC NULLS LAST""",
    )


PROFIT_YEARS_IN_CATEGORY_PAIRED_SQL = _profit_years_sql(sql.CATEGORY_PAIRS, "category_pairs")
PROFIT_YEARS_IN_CATEGORY_BY_LINE_SQL = _profit_years_sql(sql.CATEGORY_BY_LINE, "category_by_line")
PROFIT_BY_YEAR_PAIRED_SQL = _profit_by_year_sql(sql.PAIRS, "pairs")
PROFIT_BY_YEAR_BY_LINE_SQL = _profit_by_year_sql(sql.BY_LINE, "by_line")
MARKUP_BY_YEAR_PAIRED_SQL = _markup_by_year_sql(sql.PAIRS, "pairs")
MARKUP_BY_YEAR_BY_LINE_SQL = _markup_by_year_sql(sql.BY_LINE, "by_line")

AVG_LINE_PROFIT_SQL = sql.statement(body="SELECT CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit FROM priced")

PROFIT_BAND_LINES_SQL = sql.statement(
    "stats AS (SELECT sum(profit) AS total, count(profit) AS counted FROM priced)",
    body="""
SELECT p.product_name, CAST(p.profit AS DOUBLE) AS profit,
       CAST(s.total AS DOUBLE) / s.counted AS avg_profit,
       CASE WHEN p.profit * s.counted > s.total THEN 'Above Average' ELSE 'Below Average' END AS band
FROM priced p, stats s""",
)

PROFIT_BAND_COUNTS_SQL = sql.statement(
    "stats AS (SELECT sum(profit) AS total, count(profit) AS counted FROM priced)",
    """banded AS (
  SELECT p.product_name,
         CASE WHEN p.profit * s.counted > s.total THEN 'Above Average' ELSE 'Below Average' END AS band
  FROM priced p, stats s)""",
    body="SELECT band, count(product_name) AS line_count FROM banded GROUP BY band ORDER BY line_count DESC",
)

LINE_MARKUP_SQL = sql.statement(
    body=f"""
SELECT product_name, CAST(revenue AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost,
       CAST(profit AS DOUBLE) AS profit, {sql.exact_ratio("100 * profit", "cost", 2)} AS markup_pct
FROM priced ORDER BY markup_pct DESC NULLS LAST"""
)

MARGIN_BY_YEAR_BY_LINE_SQL = sql.statement(
    sql.BY_LINE,
    body=f"""
SELECT year, {sql.money("sum(revenue)", 3)} AS revenue, {sql.money("sum(profit)", 3)} AS profit,
       {sql.exact_ratio("100 * sum(profit)", "sum(revenue)", 2)} AS margin_pct
FROM by_line GROUP BY year ORDER BY year NULLS FIRST""",
)

MARGIN_BY_CATEGORY_BY_LINE_SQL = sql.statement(
    body=f"""
SELECT category_name, {sql.money("sum(revenue)", 3)} AS revenue, {sql.money("sum(profit)", 3)} AS profit,
       {sql.exact_ratio("100 * sum(profit)", "sum(revenue)", 2)} AS margin_pct,
       CAST(row_number() OVER (ORDER BY round(sum(profit), 3) DESC NULLS LAST, category_name ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM categorized GROUP BY category_name ORDER BY rank""",
)
