"""Revenue by product category and subcategory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import exact_percent, exact_ratio, to_double
from spokewise.operators import ranked, top_n
from spokewise.plans import sql_text as sql
from spokewise.plans.common import asc_first, desc_rounded, growth_over_prior_year, period_totals, rounded
from spokewise.sources.tables import RetailTables


def revenue_by_category(tables: RetailTables) -> DataFrame:
    """Revenue per category to 3 places, largest first."""
    totals = period_totals(tables, [], ["category_name"])
    return totals.select("category_name", rounded("revenue", 3)).orderBy(F.col("revenue").desc_nulls_last())


def category_growth(tables: RetailTables) -> DataFrame:
    """Revenue and profit per category and year, each with its growth over the prior year.

    Each priced line counts once in its own year. A growth compares a year
    with the calendar year just before it: it is NULL when the category had
    no sales that year, when its figure there was 0, and for lines without an
    order date. Growth is computed from the unrounded sums and rounded to 2
    places. The window per category sees one row per year.
    """
    totals = period_totals(tables, ["year"], ["category_name"])
    return totals.select(
        "category_name",
        "year",
        rounded("revenue", 3),
        growth_over_prior_year("revenue", ["category_name"]),
        rounded("profit", 3),
        growth_over_prior_year("profit", ["category_name"]),
    ).orderBy(asc_first("category_name"), asc_first("year"))


def subcategory_share_of_category(tables: RetailTables) -> DataFrame:
    """Each subcategory's revenue per year and its share of its category's revenue that year.

    Each priced line counts once in its own year. The share is 100 ×
    subcategory revenue ÷ the category's revenue in the same year, from the
    unrounded sums and rounded to 2 places, so a category's shares add up to
    100 (up to rounding); NULL when the category had no revenue. The window per
    year and category sees one row per subcategory.
    """
    totals = period_totals(tables, ["year"], ["category_name", "subcategory_name"])
    category_revenue = F.sum("revenue").over(Window.partitionBy("year", "category_name"))
    return totals.select(
        "year",
        "category_name",
        "subcategory_name",
        rounded("revenue", 3),
        to_double(exact_percent("revenue", category_revenue, 2)).alias("share_pct"),
    ).orderBy(asc_first("year"), asc_first("category_name"), asc_first("subcategory_name"))


def avg_revenue_by_category(tables: RetailTables) -> DataFrame:
    """Mean revenue of a priced line per category, to 3 places, largest first."""
    totals = period_totals(tables, [], ["category_name"])
    mean = to_double(exact_ratio("revenue", "revenue_lines", 3)).alias("avg_revenue")
    return totals.select("category_name", mean).orderBy(F.col("avg_revenue").desc_nulls_last())


def avg_revenue_by_subcategory(tables: RetailTables) -> DataFrame:
    """Mean revenue of a priced line per subcategory, to 3 places, largest first."""
    totals = period_totals(tables, [], ["subcategory_name"])
    mean = to_double(exact_ratio("revenue", "revenue_lines", 3)).alias("avg_revenue")
    return totals.select("subcategory_name", mean).orderBy(F.col("avg_revenue").desc_nulls_last())


def categories_ranked_in_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Categories ranked by revenue (to 3 places) within each year; all ranks kept."""
    totals = period_totals(tables, ["year"], ["category_name"], attribution)
    ranks = ranked(totals, [desc_rounded("revenue", 3), asc_first("category_name")], within=["year"])
    return ranks.select("year", "category_name", rounded("revenue", 3), "rank")


def years_ranked_in_category(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """Years ranked by revenue (to 3 places) within each category."""
    totals = period_totals(tables, ["year"], ["category_name"], attribution)
    ranks = ranked(totals, [desc_rounded("revenue", 3), asc_first("year")], within=["category_name"])
    return ranks.select("year", "category_name", rounded("revenue", 3), "rank")


def top_subcategories(tables: RetailTables, n: int = 5) -> DataFrame:
    """The ``n`` subcategories with the most revenue (to 3 places), with their rank."""
    totals = period_totals(tables, [], ["subcategory_name"])
    best = top_n(totals, [desc_rounded("revenue", 3), asc_first("subcategory_name")], n)
    return best.select("subcategory_name", rounded("revenue", 3), "rank")


def best_subcategory_per_year(tables: RetailTables, attribution: str = "line") -> DataFrame:
    """The subcategory with the most revenue (to 3 places) in each year."""
    totals = period_totals(tables, ["year"], ["subcategory_name"], attribution)
    best = top_n(totals, [desc_rounded("revenue", 3), asc_first("subcategory_name")], 1, within=["year"])
    return best.select("year", "subcategory_name", rounded("revenue", 3), "rank")


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

REVENUE_BY_CATEGORY_SQL = sql.statement(
    body=f"""
SELECT category_name, {sql.money("sum(revenue)", 3)} AS revenue
FROM categorized GROUP BY category_name ORDER BY revenue DESC NULLS LAST"""
)

AVG_REVENUE_BY_CATEGORY_SQL = sql.statement(
    body=f"""
SELECT category_name, {sql.exact_ratio("sum(revenue)", "count(revenue)", 3)} AS avg_revenue
FROM categorized GROUP BY category_name ORDER BY avg_revenue DESC NULLS LAST"""
)

AVG_REVENUE_BY_SUBCATEGORY_SQL = sql.statement(
    body=f"""
SELECT subcategory_name, {sql.exact_ratio("sum(revenue)", "count(revenue)", 3)} AS avg_revenue
FROM subcategorized GROUP BY subcategory_name ORDER BY avg_revenue DESC NULLS LAST"""
)

TOP_SUBCATEGORIES_SQL = sql.statement(
    body=f"""
SELECT subcategory_name, {sql.money("sum(revenue)", 3)} AS revenue,
       CAST(row_number() OVER (ORDER BY round(sum(revenue), 3) DESC NULLS LAST,
            subcategory_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM subcategorized GROUP BY subcategory_name
QUALIFY rank <= 5"""
)


def _categories_in_year_sql(cte: str, source: str) -> str:
    return sql.statement(
        cte,
        body=f"""
SELECT year, category_name, {sql.money("sum(revenue)", 3)} AS revenue,
       CAST(row_number() OVER (PARTITION BY year ORDER BY round(sum(revenue), 3) DESC NULLS LAST,
            category_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM {source} GROUP BY year, category_name""",
    )


def _years_in_category_sql(cte: str, source: str) -> str:
    return sql.statement(
        cte,
        body=f"""
SELECT year, category_name, {sql.money("sum(revenue)", 3)} AS revenue,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY round(sum(revenue), 3) DESC NULLS LAST,
            year ASC NULLS FIRST) AS INTEGER) AS rank
FROM {source} GROUP BY year, category_name""",
    )


def _best_subcategory_sql(cte: str, source: str) -> str:
    return sql.statement(
        cte,
        body=f"""
SELECT year, subcategory_name, {sql.money("sum(revenue)", 3)} AS revenue,
       CAST(row_number() OVER (PARTITION BY year ORDER BY round(sum(revenue), 3) DESC NULLS LAST,
            subcategory_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM {source} GROUP BY year, subcategory_name
QUALIFY rank = 1""",
    )


CATEGORIES_RANKED_IN_YEAR_PAIRED_SQL = _categories_in_year_sql(sql.CATEGORY_PAIRS, "category_pairs")
CATEGORIES_RANKED_IN_YEAR_BY_LINE_SQL = _categories_in_year_sql(sql.CATEGORY_BY_LINE, "category_by_line")
YEARS_RANKED_IN_CATEGORY_PAIRED_SQL = _years_in_category_sql(sql.CATEGORY_PAIRS, "category_pairs")
YEARS_RANKED_IN_CATEGORY_BY_LINE_SQL = _years_in_category_sql(sql.CATEGORY_BY_LINE, "category_by_line")
BEST_SUBCATEGORY_PER_YEAR_PAIRED_SQL = _best_subcategory_sql(sql.SUBCATEGORY_PAIRS, "subcategory_pairs")
BEST_SUBCATEGORY_PER_YEAR_BY_LINE_SQL = _best_subcategory_sql(sql.SUBCATEGORY_BY_LINE, "subcategory_by_line")

CATEGORY_GROWTH_BY_LINE_SQL = sql.statement(
    sql.CATEGORY_BY_LINE,
    """yearly AS (
  SELECT category_name, year, sum(revenue) AS revenue, sum(profit) AS profit
  FROM category_by_line GROUP BY category_name, year)""",
    """stepped AS (
  SELECT *,
         CASE WHEN lag(year) OVER w = year - 1 THEN lag(revenue) OVER w END AS revenue_before,
         CASE WHEN lag(year) OVER w = year - 1 THEN lag(profit) OVER w END AS profit_before
  FROM yearly
  WINDOW w AS (PARTITION BY category_name ORDER BY year ASC NULLS FIRST))""",
    body=f"""
SELECT category_name, year,
       {sql.money("revenue", 3)} AS revenue,
       {sql.exact_ratio("100 * (revenue - revenue_before)", "revenue_before", 2)} AS revenue_growth_pct,
       {sql.money("profit", 3)} AS profit,
       {sql.exact_ratio("100 * (profit - profit_before)", "profit_before", 2)} AS profit_growth_pct
FROM stepped ORDER BY category_name ASC NULLS FIRST, year ASC NULLS FIRST""",
)

SUBCATEGORY_SHARE_OF_CATEGORY_BY_LINE_SQL = sql.statement(
    """yearly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, category_name, subcategory_name, sum(revenue) AS revenue
  FROM categorized GROUP BY 1, 2, 3)""",
    """with_totals AS (
  SELECT *, sum(revenue) OVER (PARTITION BY year, category_name) AS category_revenue FROM yearly)""",
    body=f"""
SELECT year, category_name, subcategory_name, {sql.money("revenue", 3)} AS revenue,
       {sql.exact_ratio("100 * revenue", "category_revenue", 2)} AS share_pct
FROM with_totals
ORDER BY year ASC NULLS FIRST, category_name ASC NULLS FIRST, subcategory_name ASC NULLS FIRST""",
)
