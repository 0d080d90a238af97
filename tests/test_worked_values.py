"""Every ranking and total on the hand-sized fixture, against values worked out by hand.

Priced lines: A 1 x 100 and B 2 x 10 in 2015, C 3 x 10 and D 2 x 100 in 2016,
E 1 x 1.005 in 2017. Order F is for an unknown product, and D's line was sold in
both territories.
"""

from __future__ import annotations

from datetime import date

import fixture
import pytest

from spokewise.functions.numeric import exact_percent
from spokewise.plans import categories, customer_base, customers, loyalty, products, profit, quality, sales

PLAIN = [
    (sales.orders_by_year, [(2015, 2), (2016, 2), (2017, 2)]),
    (categories.avg_revenue_by_category, [("Vehicles", 150.0), ("Extras", 17.002)]),
    (categories.avg_revenue_by_subcategory, [("Road", 150.0), ("Bottles", 17.002)]),
    (categories.top_subcategories, [("Road", 300.0, 1), ("Bottles", 51.005, 2)]),
    (
        categories.subcategory_share_of_category,
        [(2015, "Extras", "Bottles", 20.0, 100.0), (2015, "Vehicles", "Road", 100.0, 100.0), (2016, "Extras", "Bottles", 30.0, 100.0), (2016, "Vehicles", "Road", 200.0, 100.0), (2017, "Extras", "Bottles", 1.005, 100.0)],
    ),
    # Units count for unknown products too, and namesakes are one name.
    (customers.top_customers_by_units, [("ANA LEE", 2015, 3, 1), ("ANA LEE", 2016, 3, 1), ("BO KIM", 2016, 2, 2), ("BO KIM", 2017, 5, 1), ("ANA LEE", 2017, 1, 2)]),
    # One order each: the smaller customer key comes first.
    (
        customers.top_customers_by_orders,
        [(1, "ANA LEE", 2015, 1, 1), (2, "ANA LEE", 2015, 1, 2), (1, "ANA LEE", 2016, 1, 1), (3, "BO KIM", 2016, 1, 2), (1, "ANA LEE", 2017, 1, 1), (3, "BO KIM", 2017, 1, 2)],
    ),
    (customers.customer_profitability, [("BO KIM", 2, 80.0), ("ANA LEE", 7, 71.005)]),
    # An unknown income comes first from below and last from above.
    (customers.customers_by_income_asc, [(None, "F", None, 1), ("BO KIM", "F", 20000, 2), ("CY ROE", "F", 50000, 3), ("ANA LEE", "F", 90000, 4), ("ANA LEE", "F", 100000, 5)]),
    (
        customers.highest_income_customers,
        [(2, "ANA LEE", "F", 100000, 1), (1, "ANA LEE", "F", 90000, 2), (4, "CY ROE", "F", 50000, 3), (3, "BO KIM", "F", 20000, 4), (5, None, "F", None, 5)],
    ),
    (customers.income_revenue_overlap, [(2, 100000, 1, True), (1, 90000, 2, True), (4, 50000, 3, False), (3, 20000, 4, True), (5, None, 5, False)]),
    (products.top_products_by_revenue, [("Racer", 300.0), ("Flask", 50.0), ("Sticker", 1.005)]),
    (products.top_products_by_profit, [("Racer", 120.0, 1), ("Flask", 30.0, 2), ("Sticker", 1.005, 3)]),
    (products.markup_by_product, [("Flask", 50.0, 20.0, 30.0, 150.0), ("Racer", 300.0, 180.0, 120.0, 66.67), ("Sticker", 1.005, 0.0, 1.005, None)]),
    (products.units_by_product_color, [("Red", 9)]),
    (customer_base.revenue_by_income_band, [(90000, 1, 1, 131.005, 131.01), (100000, 1, 1, 20.0, 20.0), (20000, 1, 1, 200.0, 200.0), (50000, 1, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]),
    (
        customer_base.new_and_returning_revenue,
        [(2015, "new", 2, 120.0, 100.0), (2016, "returning", 1, 30.0, 13.04), (2016, "new", 1, 200.0, 86.96), (2017, "returning", 1, 1.005, 100.0)],
    ),
    # BO KIM has one order in each region in 2016; the first by name is home.
    (
        customer_base.customer_base_by_region_and_year,
        [("North", 2015, 2, None, 2), ("North", 2016, 1, -50.0, 1), ("South", 2016, 2, None, 1), ("North", 2017, 1, 0.0, 1), ("South", 2017, 1, -50.0, 1)],
    ),
    (quality.suspicious_orders, [("B", 1, 1, 1, 1), ("D", 1, 1, 2, 0)]),
    # Two of three customers have one order each: equal scores, and some scores stay unused.
    (
        loyalty.customer_segments,
        [(1, date(2017, 2, 1), 3, 131.005, 4, 4, 2), (2, date(2015, 12, 5), 1, 20.0, 1, 1, 1), (3, date(2016, 3, 20), 1, 200.0, 2, 1, 4)],
    ),
    # Followed by a purchase after 66, 319 and 383 days; open after 0, 1 and 425.
    (loyalty.time_to_next_purchase, [(66, 4, 1, 75.0), (319, 3, 1, 50.0), (383, 2, 1, 25.0)]),
    (loyalty.next_purchases, [(1, 2, 1, 100.0, 1.0), (2, 3, 1, 100.0, 1.0)]),
    (
        loyalty.cohort_value,
        [(date(2015, 10, 1), k, 2, active, profit) for k, (active, profit) in enumerate([(100.0, 26.0), (50.0, 35.0), (0.0, 35.0), (0.0, 35.0), (0.0, 35.0), (50.0, 35.5025)])]
        + [(date(2016, 1, 1), k, 1, 0.0 if k else 100.0, 80.0) for k in range(5)],
    ),
]


@pytest.fixture(scope="module")
def tables(spark):
    return fixture.tables(spark)


def test_pairs_of_products_ignore_rows_without_an_order(spark):
    rows = [(date(2017, 1, 1), order, product, 1, 1, 1, 1) for order, product in [("X", 1), ("X", 2), ("Y", 1), ("Y", 2), ("Z", 1), (None, 1), (None, 3)]]
    got = customer_base.products_bought_together(fixture.tables(spark, shards=[fixture.shard(spark, rows)])).collect()
    assert [tuple(r) for r in got] == [(1, 2, 2, pytest.approx(200 / 3), 100.0, 1.0)]


def test_unusual_quantities_are_far_above_those_of_their_product(spark):
    bought = [(1, q) for q in (1, 1, 1, 2, 4, 5, None)] + [(2, q) for q in (1, 2, 2, 3, 6, 7)] + [(99, 9)] * 6
    rows = [(date(2017, 1, 1), f"{k}", product, None, 1, 1, q) for k, (product, q) in enumerate(bought)]
    got = quality.unusual_quantities(fixture.tables(spark, shards=[fixture.shard(spark, rows + rows)])).collect()
    # Product 1: quartiles 1 and 4, so 13 is still usual. Product 2: 2 and 6. Product 99 has equal quantities.
    assert got == []
    more = rows + [(None, "last", 99, 5, 1, 1, 13), (None, "next", 99, 5, 1, 1, 12)]
    got = quality.unusual_quantities(fixture.tables(spark, shards=[fixture.shard(spark, more)])).collect()
    assert [tuple(r) for r in got] == [("last", None, 5, 99, 13, 12)]


def test_a_ratio_beyond_a_long_raises_instead_of_wrapping(spark):
    pairs = spark.createDataFrame([("100000000000000000", "0.01")], "part string, whole string").selectExpr("cast(part as decimal(38,4)) part", "cast(whole as decimal(38,4)) whole")
    with pytest.raises(Exception, match="ratio too large"):
        pairs.select(exact_percent("part", "whole", 2)).collect()
