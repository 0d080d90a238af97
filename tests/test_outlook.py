"""Forecasts, likely buyers, combinable customer counts and customers entered twice."""

from __future__ import annotations

from datetime import date

import fixture
import pytest
from pyspark.sql import functions as F
from support import data_dir

from spokewise import load_tables
from spokewise.plans import forecast, identities, reach


def monthly_sales(units):
    """A line of product 1 for each month from January 2015 on, with the given units."""
    return [(date(2015 + k // 12, k % 12 + 1, 9), f"M{k}", 1, k % 3 + 1, 1, 1, n) for k, n in enumerate(units) if n]


def test_forecast_scales_the_year_before(spark):
    units = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120]
    t = fixture.tables(spark, sales=monthly_sales(units + [2 * n for n in units]))
    rows = {r["month"]: (r["units"], r["forecast"]) for r in forecast.units_forecast(t).collect()}
    assert rows[date(2016, 10, 1)] == (200, 200.0) and rows[date(2016, 12, 1)] == (240, 240.0)
    assert rows[date(2017, 1, 1)] == (None, 40.0) and rows[date(2017, 3, 1)] == (None, 120.0) and len(rows) == 6
    short = fixture.tables(spark, sales=monthly_sales([3, 6, 9, 0, 0, 5]))
    assert [r["forecast"] for r in forecast.units_forecast(short).orderBy("month").collect()] == [6.0] * 3 + [pytest.approx(5 / 3)] * 3
    returned = fixture.tables(spark, sales=monthly_sales([3, 6, 9, 0, 0, -5]))
    assert [r["forecast"] for r in forecast.units_forecast(returned).orderBy("month").collect()] == [6.0] * 3 + [0.0] * 3


def without_later_lines(tables, first):
    """The tables with all lines from ``first`` on changed, except for one in the last month."""
    later = F.coalesce(F.col("order_date") >= F.lit(first), F.lit(False))
    last = F.col("order_date") >= F.lit(date(2017, 12, 1))
    return tables.with_shards([s.where(~later | last).withColumn("order_quantity", F.when(later, F.lit(1)).otherwise(F.col("order_quantity"))) for s in tables.shards])


def test_forecast_beats_the_year_before_and_does_not_look_ahead(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    rows = forecast.units_forecast(tables).where("units is not null").collect()
    year_before = {(r["category_name"], r["month"].month): r["units"] for r in forecast.units_forecast(tables.with_shards([s.where("order_date < '2017-01-01'") for s in tables.shards])).where("units is not null").collect()}
    error = sum(abs(r["units"] - r["forecast"]) for r in rows)
    assert error < 0.6 * sum(abs(r["units"] - year_before[r["category_name"], r["month"].month]) for r in rows)
    changed = forecast.units_forecast(without_later_lines(tables, date(2017, 10, 1))).where("units is not null").collect()
    of = lambda found: {(r["category_name"], r["month"]): r["forecast"] for r in found}
    assert of(changed) == of(rows)


def test_likely_buyers_beat_the_overall_share_and_do_not_look_ahead(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    rows = forecast.likely_buyers(tables).collect()
    tested = [r for r in rows if r["bought"] is not None]
    share = sum(r["bought"] for r in tested) / len(tested)
    assert sum((r["buy_probability"] - r["bought"]) ** 2 for r in tested) / len(tested) < share * (1 - share)
    assert all(0 <= r["buy_probability"] <= 1 for r in rows) and {r["period_start"] for r in rows} == {date(2017, 10, 1), date(2018, 1, 1)}
    changed = forecast.likely_buyers(without_later_lines(tables, date(2017, 10, 1))).where("period_start = '2017-10-01'").collect()
    assert {r["customer_key"]: r["buy_probability"] for r in changed} == {r["customer_key"]: r["buy_probability"] for r in tested}


def test_likely_buyers_of_a_short_history(spark):
    rows = forecast.likely_buyers(fixture.tables(spark)).collect()
    assert {(r["period_start"], r["customer_key"], r["bought"]) for r in rows} == {
        *((date(2016, 12, 1), k, k != 2) for k in (1, 2, 3)),
        *((date(2017, 3, 1), k, None) for k in (1, 2, 3)),
    }


def test_stored_customer_counts_combine_for_any_regions_and_months(spark, scratch):
    tables = load_tables(spark, data_dir("sf0.01"))
    counts = reach.write_customer_counts(tables, f"{scratch}/counts")
    rows = tables.shards[0].unionByName(tables.shards[1]).unionByName(tables.shards[2]).where("order_date is not null")
    known = rows.join(tables.customers.select("customer_key"), "customer_key").join(tables.territories, F.col("territory_key") == F.col("sales_territory_key"))
    bought = {(r[0], r[1], r[2]) for r in known.select("region", F.trunc("order_date", "month"), "customer_key").distinct().collect()}
    months = sorted({m for _, m, _ in bought})
    got = {(r["region"], r["month"]): r["active_customers"] for r in reach.active_customers(counts).collect()}
    assert set(got) == {(region, m) for region in {None, *(r for r, _, _ in bought)} for m in months}
    for (region, month), estimate in got.items():
        window = months[max(months.index(month) - 11, 0) : months.index(month) + 1]
        assert estimate == pytest.approx(len({c for r, m, c in bought if region in (None, r) and m in window}), rel=0.05)
    some = sorted({r for r, _, _ in bought})[:3]
    chosen = reach.customers_in(counts, some, [str(m) for m in months[5:20:3]])
    assert chosen == pytest.approx(len({c for r, m, c in bought if r in some and m in months[5:20:3]}), rel=0.05)


def test_customers_entered_twice_are_one_person(spark):
    # Names and birth dates made up for the test.
    first, other = date(1980, 1, 1), date(1980, 1, 2)
    rows = [
        (1, "Ana", "Lee", first), (2, " ANA ", "Le", first), (3, "An", "Le", first),  # 1 and 3 are linked over 2
        (4, "Ana", "Lee", other),  # a namesake
        (5, "José", "Ruiz", first), (6, "JOSÉ", "Ruiz", first), (7, "José", "Ruis", first),
        (8, "Ruiz", None, first), (9, "Ruiz", None, first), (10, "Bo", "Kim", None), (11, "Bo", "Kim", None),
        (12, "Xana", "Leo", first),  # two characters from 1
        (13, "ab", "cd", first), (14, "ba", "cd", first),  # two replaced
    ]
    got = {r[0]: (r[1], r[2]) for r in identities.customer_identities(spark.createDataFrame(rows, "customer_key long, first_name string, last_name string, birth_date date")).collect()}
    people = [{1, 2, 3}, {4}, {5, 6, 7}, {8}, {9}, {10}, {11}, {12}, {13}, {14}]
    assert got == {key: (max(person), len(person)) for person in people for key in person}
