"""Relations that must hold between reports, whatever the data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from support import data_dir

from spokewise import load_tables
from spokewise.plans import activity, datasets, profit, sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return load_tables(spark, data_dir(request.param))


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_line_attributed_years_add_up_to_all_priced_lines(tables):
    lines = datasets.dated_priced_lines(tables)
    by_year = sales.revenue_timeline(tables, attribution="line")
    expected = lines.groupBy(F.year("order_date").alias("year")).agg(F.sum("revenue").alias("revenue"))
    want = {r["year"]: float(round(r["revenue"], 3)) for r in expected.collect()}
    got = {r["year"]: r["revenue"] for r in by_year.collect()}
    assert got.keys() == want.keys()
    for year in want:
        assert math.isclose(got[year], want[year], abs_tol=1e-9)
    assert math.isclose(sum(got.values()), float(_total(datasets.priced_lines(tables), "revenue")), abs_tol=0.01)


def test_customer_pairing_inflates_but_never_deflates(tables):
    # Each line of a customer pairs at least with itself, so the paired total
    # of a year is at least the revenue of that year's lines that have a customer.
    paired = {r["year"]: r["revenue"] for r in sales.revenue_by_year(tables, attribution="customer").collect()}
    own = (
        datasets.dated_priced_lines(tables)
        .where(F.col("customer_key").isNotNull())
        .groupBy(F.year("order_date").alias("year"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    for row in own.collect():
        if row["revenue"]:
            assert paired[row["year"]] >= float(round(row["revenue"], 2))


def test_active_and_inactive_customers_make_up_all_customers(tables):
    inactive = activity.inactive_customers(tables).count()
    buyers = tables.customers.join(
        datasets.sales_lines(tables).select("customer_key").distinct(), "customer_key", "left_semi"
    ).count()
    assert inactive + buyers == tables.customers.count()


def test_band_counts_add_up_to_priced_lines(tables):
    counts = {r["band"]: r["line_count"] for r in profit.profit_band_counts(tables).collect()}
    named = datasets.profit_lines(tables).where(F.col("product_name").isNotNull()).count()
    assert sum(counts.values()) == named
