"""Reports on the hand-sized fixture, against values worked out by hand."""

from __future__ import annotations

from datetime import date

import fixture
import pytest

from spokewise.plans import activity, categories, customers, datasets, profit, sales


@pytest.fixture(scope="module")
def t(spark):
    return fixture.tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_counts_of_each_grain(t):
    assert datasets.all_rows(t).count() == 8
    assert datasets.territory_sales_lines(t).count() == 7
    assert datasets.sales_lines(t).count() == 6
    assert datasets.priced_lines(t).count() == 5


def test_units_by_year_counts_every_distinct_row(t):
    assert sorted(rows(sales.units_by_year(t))) == [(2015, 5), (2016, 7), (2017, 6)]


def test_revenue_by_year_as_written_and_by_line(t):
    assert sorted(rows(sales.revenue_by_year(t, "customer"))) == [(2015, 151.01), (2016, 331.01), (2017, 331.01)]
    assert sorted(rows(sales.revenue_by_year(t, "line"))) == [(2015, 120.0), (2016, 230.0), (2017, 1.01)]


def test_revenue_by_category_drops_unsold_category(t):
    assert rows(categories.revenue_by_category(t)) == [("Vehicles", 300.0), ("Extras", 51.005)]


def test_top_customers_by_revenue_merges_namesakes(t):
    assert rows(customers.top_customers_by_revenue(t)) == [("BO KIM", 200.0, 1), ("ANA LEE", 151.005, 2)]


def test_yoy_growth_as_written(t):
    assert rows(sales.yoy_growth(t, "customer")) == [(2015, 151.005, None), (2016, 331.005, 119.2), (2017, 331.005, 0.0)]


def test_monthly_moving_average_and_change_as_written(t):
    moving = rows(sales.monthly_moving_avg(t, "customer").orderBy("year", "month"))
    assert [r[4] for r in moving] == [131.0, 75.5, 131.0, 165.5, 331.0]
    assert [r[3] for r in moving] == [1, 2, 1, 2, 1]
    change = rows(sales.monthly_change(t, "customer").orderBy("year", "month"))
    assert [r[3] for r in change] == [None, -111.0, 111.0, 69.0, 131.0]


def test_profit_mean_and_bands(t):
    assert rows(profit.avg_line_profit(t)) == [(pytest.approx(30.201),)]
    assert rows(profit.profit_band_counts(t)) == [("Below Average", 3), ("Above Average", 2)]


def test_line_markup_divides_by_cost(t):
    assert [r[4] for r in rows(profit.line_markup(t))] == [150.0, 150.0, 66.67, 66.67, None]


def test_customer_activity(t):
    assert sorted(r[0] for r in rows(activity.inactive_customers(t))) == [4, 5]
    assert rows(activity.customer_count(t)) == [(4,)]
    assert rows(activity.inactive_customer_count(t)) == [(1,)]
    assert rows(activity.single_unit_buyer_count(t)) == [(1,)]
    assert rows(activity.single_unit_buyers(t)) == [("ANA LEE", 1)]
    assert rows(activity.single_order_customers(t)) == [(2, "ANA LEE")]


def test_trailing_three_months_fills_empty_months(t):
    got = rows(sales.trailing_three_months(t))
    assert got[0] == (2015, 11, 100.0, 100.0)
    assert (2016, 2, 0.0, 16.67) in got  # (20 + 30 + 0) / 3
    assert len(got) == 16  # November 2015 to February 2017


def test_null_quantity_is_in_names_but_not_in_inactive(spark):
    extra = fixture.SALES + [(date(2017, 3, 1), "G", 2, 4, 1, 1, None)]
    t = fixture.tables(spark, sales=extra)
    assert sorted(r[0] for r in rows(activity.inactive_customers(t))) == [5]
    names = sorted(rows(activity.inactive_customer_names(t)), key=str)
    assert names == [("CY ROE", None), (None, None)]
    assert rows(activity.inactive_customer_count(t)) == [(1,)]


def test_null_customer_key_never_pairs(spark):
    extra = fixture.SALES + [(date(2017, 3, 1), "H", 1, None, 1, 1, 4)]
    t = fixture.tables(spark, sales=extra)
    as_written = dict(rows(sales.revenue_by_year(t, "customer")))
    assert as_written[2017] == 331.01
    by_line = dict(rows(sales.revenue_by_year(t, "line")))
    assert by_line[2017] == 401.01


def test_paired_categories_with_missing_customer_and_quantity_and_a_copy(spark):
    # Customer 1 has two lines in 2017, one of them without a quantity and stored twice.
    unknown = (date(2017, 3, 2), "I", 2, 1, 1, 1, None)
    t = fixture.tables(spark, sales=[*fixture.SALES, (date(2017, 3, 1), "H", 1, None, 1, 1, 4), unknown, unknown])
    got = rows(categories.categories_ranked_in_year(t, "customer"))
    assert sorted(r for r in got if r[0] == 2017) == [(2017, "Extras", 62.01, 2), (2017, "Vehicles", 400.0, 1)]


def test_profit_equal_to_the_mean_is_below(spark):
    # Two lines with profits 4 and 8 around a third line of exactly the mean, 6.
    products = [(1, 10, "P4", "5", "1"), (2, 10, "P8", "9", "1"), (3, 10, "P6", "7", "1")]
    sales_rows = [
        (date(2016, 1, 1), "A", 1, 1, 1, 1, 1),
        (date(2016, 1, 2), "B", 2, 1, 1, 1, 1),
        (date(2016, 1, 3), "C", 3, 1, 1, 1, 1),
    ]
    t = fixture.tables(spark, sales=sales_rows, products=products)
    bands = {r[0]: r[3] for r in rows(profit.profit_band_lines(t))}
    assert bands == {"P4": "Below Average", "P8": "Above Average", "P6": "Below Average"}


def test_tie_at_top_n_cutoff_breaks_by_name(spark):
    # Four products with equal units; the top three are the first names.
    products = [(k, 10, name, "1", "0") for k, name in [(1, "D"), (2, "B"), (3, "C"), (4, "A")]]
    sales_rows = [(date(2016, 1, k), f"O{k}", k, 1, 1, 1, 2) for k in range(1, 5)]
    t = fixture.tables(spark, sales=sales_rows, products=products)
    from spokewise.plans import products as product_reports

    got = rows(product_reports.top_products_by_units(t, n=3).orderBy("rank"))
    assert got == [("A", 2, 1), ("B", 2, 2), ("C", 2, 3)]


def test_empty_shard_and_reordered_columns_change_nothing(spark, t):
    base = sorted(rows(sales.revenue_by_year(t, "customer")))
    shards = [fixture.shard(spark, r) for r in fixture.by_year(fixture.SALES)]
    reordered = shards[1].select(*reversed(shards[1].columns))
    empty = fixture.shard(spark, [])
    other = fixture.tables(spark, shards=[shards[0], reordered, empty, shards[2]])
    assert sorted(rows(sales.revenue_by_year(other, "customer"))) == base


def test_year_whose_only_buyer_has_no_priced_line_has_no_row(spark):
    # Customer 6 buys only an unknown product, and is the only buyer in 2018.
    extra = fixture.SALES + [(date(2018, 1, 1), "Z", 99, 6, 1, 1, 1)]
    t = fixture.tables(spark, sales=extra)
    assert sorted(rows(sales.revenue_by_year(t, "customer"))) == [(2015, 151.01), (2016, 331.01), (2017, 331.01)]
    assert 2018 not in dict(rows(sales.revenue_by_year(t, "line")))
    per_category = rows(categories.categories_ranked_in_year(t, "customer"))
    assert {r[0] for r in per_category} == {2015, 2016, 2017}
    assert all(r[1] is not None for r in per_category)


def test_margin_divides_profit_by_revenue(t):
    assert rows(profit.margin_by_year(t)) == [
        (2015, 120.0, 52.0, 43.33),
        (2016, 230.0, 98.0, 42.61),
        (2017, 1.005, 1.005, 100.0),
    ]


def test_margin_per_category_sits_beside_the_profit_rank(t):
    # The unsold category has no row; the sticker's zero cost still counts.
    assert rows(profit.margin_by_category(t)) == [
        ("Vehicles", 300.0, 120.0, 40.0, 1),
        ("Extras", 51.005, 31.005, 60.79, 2),
    ]


def test_category_growth_compares_with_the_calendar_year_before(spark):
    # Caps sell in 2015 and 2017 only, so 2017 has no prior year to grow from.
    extra = fixture.SALES + [(date(2015, 6, 1), "H", 4, 3, 1, 1, 1), (date(2017, 6, 1), "I", 4, 3, 1, 1, 2)]
    t = fixture.tables(spark, sales=extra)
    assert rows(categories.category_growth(t)) == [
        ("Apparel", 2015, 8.0, None, 3.0, None),
        ("Apparel", 2017, 16.0, None, 6.0, None),
        ("Extras", 2015, 20.0, None, 12.0, None),
        ("Extras", 2016, 30.0, 50.0, 18.0, 50.0),
        ("Extras", 2017, 1.005, -96.65, 1.005, -94.42),
        ("Vehicles", 2015, 100.0, None, 40.0, None),
        ("Vehicles", 2016, 200.0, 100.0, 80.0, 100.0),
    ]


def test_repeat_customers_count_distinct_orders_per_year(spark):
    # Order G gives customer 1 a second order in 2017; B's two lines are one order.
    extra = fixture.SALES + [(date(2017, 5, 1), "G", 2, 1, 1, 1, 1)]
    t = fixture.tables(spark, sales=extra)
    assert rows(activity.repeat_customers_by_year(t)) == [(2015, 2, 0, 0.0), (2016, 2, 0, 0.0), (2017, 2, 1, 50.0)]
