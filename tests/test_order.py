"""Reports that promise a row order return their rows in that order."""

from __future__ import annotations

import pytest
from support import data_dir

from spokewise import jobs

# report, sort column, descending (NULLs last) or ascending (NULLs first)
SORTED = [
    ("units_by_year", "units", True),
    ("revenue_by_year", "revenue", True),
    ("revenue_by_year_by_line", "revenue", True),
    ("avg_revenue_by_year", "avg_revenue", True),
    ("avg_revenue_by_year_by_line", "avg_revenue", True),
    ("revenue_timeline", "year", False),
    ("revenue_timeline_by_line", "year", False),
    ("yoy_growth", "year", False),
    ("yoy_growth_by_line", "year", False),
    ("revenue_by_category", "revenue", True),
    ("avg_revenue_by_category", "avg_revenue", True),
    ("avg_revenue_by_subcategory", "avg_revenue", True),
    ("revenue_by_region", "revenue", True),
    ("revenue_by_region_by_line", "revenue", True),
    ("top_products_by_revenue", "revenue", True),
    ("markup_by_product", "markup_pct", True),
    ("customer_profitability", "profit", True),
    ("customer_profitability_by_key", "profit", True),
    ("profit_band_counts", "line_count", True),
    ("line_markup", "markup_pct", True),
    ("markup_by_year", "profit", True),
    ("margin_by_year_by_line", "year", False),
    ("margin_by_category_by_line", "rank", False),
    ("category_growth_by_line", "category_name", False),
    ("region_growth_by_line", "region", False),
    ("subcategory_share_of_category_by_line", "year", False),
    ("repeat_customers_by_year", "year", False),
    ("markup_by_year_by_line", "profit", True),
]


def _in_order(values, descending):
    present = [v for v in values if v is not None]
    nulls = [i for i, v in enumerate(values) if v is None]
    if descending:
        assert present == sorted(present, reverse=True)
        assert nulls == list(range(len(present), len(values))), "NULLs come last"
    else:
        assert present == sorted(present)
        assert nulls == list(range(len(nulls))), "NULLs come first"


@pytest.mark.parametrize("name,column,descending", SORTED)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rows_arrive_sorted(spark, name, column, descending, tables):
    df = getattr(jobs, name)(spark, data_dir(tables))
    _in_order([row[column] for row in df.collect()], descending)


def test_months_run_in_calendar_order_across_year_ends(spark):
    rows = jobs.trailing_three_months(spark, data_dir("sf0.01")).collect()
    keys = [(r["year"], r["month"]) for r in rows]
    assert keys == sorted(keys)
    for (y0, m0), (y1, m1) in zip(keys, keys[1:]):
        assert (y1 * 12 + m1) - (y0 * 12 + m0) == 1, "every calendar month is present"


def test_top_products_by_revenue_breaks_ties_by_name(spark):
    rows = jobs.top_products_by_revenue(spark, data_dir("sf0.01")).collect()
    keys = [(-r["revenue"], r["product_name"]) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == 5
