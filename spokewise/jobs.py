"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every function here loads ``<folder>/<table>.parquet`` for the three yearly
shards and the five dimensions and returns one report as a lazy DataFrame.
Reports named ``*_by_line`` count each sales line once in its own period and
region; their plain-named counterparts reproduce the original analysis, which
pairs lines with priced lines by customer alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import activity, categories, customer_base, customers, datasets, forecast, loyalty, products, profit, publish, quality, reach, sales
from spokewise.plans import regions as region_reports
from spokewise.session import output_root
from spokewise.sources.tables import load_tables


def scan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.scan(load_tables(spark, folder), "sales")

def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.scan(load_tables(spark, folder), "products")

def scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.scan(load_tables(spark, folder), "customers")

def scan_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.scan(load_tables(spark, folder), "subcategories")

def scan_categories(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.scan(load_tables(spark, folder), "categories")

def scan_territories(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.scan(load_tables(spark, folder), "territories")

def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.sales_lines(load_tables(spark, folder))

def priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.priced_lines(load_tables(spark, folder))

def dated_priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.dated_priced_lines(load_tables(spark, folder))

def profit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.profit_lines(load_tables(spark, folder))

def regions(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.regions(load_tables(spark, folder))

def territory_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.territory_sales_lines(load_tables(spark, folder))

def units_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.units_by_year(load_tables(spark, folder))

def orders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.orders_by_year(load_tables(spark, folder))

def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_year(load_tables(spark, folder), attribution="customer")

def revenue_by_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_year(load_tables(spark, folder), attribution="line")

def months_ranked_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.months_ranked_in_year(load_tables(spark, folder), attribution="customer")

def months_ranked_in_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.months_ranked_in_year(load_tables(spark, folder), attribution="line")

def avg_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_revenue_by_year(load_tables(spark, folder), attribution="customer")

def avg_revenue_by_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_revenue_by_year(load_tables(spark, folder), attribution="line")

def quarters_ranked_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarters_ranked_in_year(load_tables(spark, folder), attribution="customer")

def quarters_ranked_in_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarters_ranked_in_year(load_tables(spark, folder), attribution="line")

def revenue_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_timeline(load_tables(spark, folder), attribution="customer")

def revenue_timeline_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_timeline(load_tables(spark, folder), attribution="line")

def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.yoy_growth(load_tables(spark, folder), attribution="customer")

def yoy_growth_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.yoy_growth(load_tables(spark, folder), attribution="line")

def monthly_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_moving_avg(load_tables(spark, folder), attribution="customer")

def monthly_moving_avg_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_moving_avg(load_tables(spark, folder), attribution="line")

def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_change(load_tables(spark, folder), attribution="customer")

def monthly_change_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_change(load_tables(spark, folder), attribution="line")

def trailing_three_months(spark: SparkSession, folder: str) -> DataFrame:
    return sales.trailing_three_months(load_tables(spark, folder))

def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return categories.revenue_by_category(load_tables(spark, folder))

def avg_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return categories.avg_revenue_by_category(load_tables(spark, folder))

def avg_revenue_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    return categories.avg_revenue_by_subcategory(load_tables(spark, folder))

def categories_ranked_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return categories.categories_ranked_in_year(load_tables(spark, folder), attribution="customer")

def categories_ranked_in_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return categories.categories_ranked_in_year(load_tables(spark, folder), attribution="line")

def years_ranked_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return categories.years_ranked_in_category(load_tables(spark, folder), attribution="customer")

def years_ranked_in_category_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return categories.years_ranked_in_category(load_tables(spark, folder), attribution="line")

def top_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return categories.top_subcategories(load_tables(spark, folder))

def best_subcategory_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return categories.best_subcategory_per_year(load_tables(spark, folder), attribution="customer")

def best_subcategory_per_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return categories.best_subcategory_per_year(load_tables(spark, folder), attribution="line")

def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.revenue_by_region(load_tables(spark, folder), attribution="customer")

def revenue_by_region_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.revenue_by_region(load_tables(spark, folder), attribution="line")

def best_region_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.best_region_per_year(load_tables(spark, folder), attribution="customer")

def best_region_per_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.best_region_per_year(load_tables(spark, folder), attribution="line")

def sales_lines_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.sales_lines_by_region(load_tables(spark, folder))

def customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.customers_by_region(load_tables(spark, folder))

def customers_by_region_approx(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.customers_by_region_approx(load_tables(spark, folder))

def top_customers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_units(load_tables(spark, folder))

def top_customers_by_units_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_units_by_key(load_tables(spark, folder))

def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_revenue(load_tables(spark, folder))

def top_customers_by_revenue_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_revenue_by_key(load_tables(spark, folder))

def customer_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_profitability(load_tables(spark, folder))

def customer_profitability_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_profitability_by_key(load_tables(spark, folder))

def customers_by_income_asc(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_income_asc(load_tables(spark, folder))

def highest_income_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.highest_income_customers(load_tables(spark, folder))

def income_revenue_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return customers.income_revenue_overlap(load_tables(spark, folder))

def top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_by_orders(load_tables(spark, folder))

def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_units(load_tables(spark, folder))

def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_revenue(load_tables(spark, folder))

def top_products_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_profit(load_tables(spark, folder))

def markup_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.markup_by_product(load_tables(spark, folder))

def units_by_product_color(spark: SparkSession, folder: str) -> DataFrame:
    return products.units_by_product_color(load_tables(spark, folder))

def profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_by_category(load_tables(spark, folder))

def profit_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_by_subcategory(load_tables(spark, folder))

def profit_years_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_years_in_category(load_tables(spark, folder), attribution="customer")

def profit_years_in_category_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_years_in_category(load_tables(spark, folder), attribution="line")

def profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_by_year(load_tables(spark, folder), attribution="customer")

def profit_by_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_by_year(load_tables(spark, folder), attribution="line")

def markup_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profit.markup_by_year(load_tables(spark, folder), attribution="customer")

def markup_by_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return profit.markup_by_year(load_tables(spark, folder), attribution="line")

def margin_by_year_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return profit.margin_by_year(load_tables(spark, folder), attribution="line")

def margin_by_category_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return profit.margin_by_category(load_tables(spark, folder))

def category_share_by_region_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.category_share_by_region(load_tables(spark, folder))

def category_growth_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return categories.category_growth(load_tables(spark, folder))

def region_growth_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return region_reports.region_growth(load_tables(spark, folder))

def subcategory_share_of_category_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return categories.subcategory_share_of_category(load_tables(spark, folder))

def repeat_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return activity.repeat_customers_by_year(load_tables(spark, folder))

def avg_line_profit(spark: SparkSession, folder: str) -> DataFrame:
    return profit.avg_line_profit(load_tables(spark, folder))

def profit_band_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_band_lines(load_tables(spark, folder))

def profit_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profit.profit_band_counts(load_tables(spark, folder))

def line_markup(spark: SparkSession, folder: str) -> DataFrame:
    return profit.line_markup(load_tables(spark, folder))

def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return activity.inactive_customers(load_tables(spark, folder))

def inactive_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return activity.inactive_customer_names(load_tables(spark, folder))

def inactive_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.inactive_customer_count(load_tables(spark, folder))

def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.customer_count(load_tables(spark, folder))

def single_unit_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return activity.single_unit_buyers(load_tables(spark, folder))

def single_unit_buyer_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.single_unit_buyer_count(load_tables(spark, folder))

def single_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    return activity.single_order_customers(load_tables(spark, folder))

def single_order_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.single_order_customer_count(load_tables(spark, folder))


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run under the shared output root; earlier runs' folders stay as they are."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def sales_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the shards into a new table and read it back."""
    return publish.consolidate_sales(load_tables(spark, folder), _new_folder(spark, "sales_consolidated"))


def shard_append(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the 2015 and 2016 shards, merge the arriving 2017 shard, read the table."""
    tables, table = load_tables(spark, folder), _new_folder(spark, "sales_appended")
    publish.consolidate_sales(tables.with_shards(tables.shards[:2], tables.shard_names[:2]), table)
    return publish.append_shard(spark, table, tables.shards[2])


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard feed and return it as read back."""
    return publish.publish_dashboard_feed(load_tables(spark, folder), _new_folder(spark, "dashboard_feed"))


def feed_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the feed of the 2015 and 2016 shards, refresh it for the arriving 2017 shard, and read it back."""
    tables = load_tables(spark, folder)
    earlier, first = tables.with_shards(tables.shards[:2], tables.shard_names[:2]), _new_folder(spark, "dashboard_feed")
    publish.publish_dashboard_feed(earlier, first)
    feed = publish.refresh_feed(earlier, tables.shards[2], [first], _new_folder(spark, "dashboard_feed"))
    return publish.read_feed(spark, feed).select(*publish.FEED_COLUMNS, (F.col("version") > 0).alias("refreshed"))


def revenue_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    return customer_base.revenue_by_income_band(load_tables(spark, folder))


def new_and_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customer_base.new_and_returning_revenue(load_tables(spark, folder))


def customer_base_by_region_and_year(spark: SparkSession, folder: str) -> DataFrame:
    return customer_base.customer_base_by_region_and_year(load_tables(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return customer_base.products_bought_together(load_tables(spark, folder))


def suspicious_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.suspicious_orders(load_tables(spark, folder))


def sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check the shards; rows of unknown products are set aside in a folder of their own."""
    return quality.sales_quality_report(load_tables(spark, folder), _new_folder(spark, "unpriced_sales"))


def unusual_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unusual_quantities(load_tables(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.customer_segments(load_tables(spark, folder))


def time_to_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.time_to_next_purchase(load_tables(spark, folder))


def next_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.next_purchases(load_tables(spark, folder))


def cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.cohort_value(load_tables(spark, folder))


def units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.units_forecast(load_tables(spark, folder))


def likely_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.likely_buyers(load_tables(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store combinable customer counts per region and month, and report yearly active customers from them."""
    counts = reach.write_customer_counts(load_tables(spark, folder), _new_folder(spark, "customer_counts"))
    return reach.active_customers(counts)
