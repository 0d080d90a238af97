"""How often reports move whole rows, and how much of them."""

from __future__ import annotations

import re
from datetime import date

import fixture
import pytest
from pyspark.sql import functions as F
from support import data_dir

from spokewise import jobs, load_tables
from spokewise.operators import consolidate, distinct_lines
from spokewise.plans import identities, profit, publish, quality
from spokewise.session import MERGED_PARTITION_BYTES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_report_brings_equal_rows_together_once(spark, scratch):
    report = quality.sales_quality_report(load_tables(spark, data_dir("sf0.001")), f"{scratch}/quarantine")
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_number", plan_of(report))) == 1


def test_suspicious_orders_are_found_with_one_shuffle(spark):
    assert plan_of(quality.suspicious_orders(load_tables(spark, data_dir("sf0.001")))).count("Exchange ") == 1


@pytest.mark.parametrize("rows", [consolidate, distinct_lines])
def test_copies_are_looked_for_only_after_the_shuffle(spark, rows):
    plan = plan_of(rows(load_tables(spark, data_dir("sf0.001")).shards))
    assert plan.count("Exchange ") == 1 and plan.rindex("Aggregate(") < plan.index("Exchange ")


def test_consolidated_rows_of_an_order_stay_together(spark):
    # Made-up orders: one of three rows stored twice, and many that share a placeholder number.
    day = date(2016, 1, 1)
    order = [(day, "A", product, 1, 1, product, 1) for product in (1, 2, 3)]
    unnumbered = [(day, "NONE", 1, customer, None, 1, None) for customer in [None, *range(2, 200)]]
    rows = consolidate([fixture.shard(spark, order + unnumbered), fixture.shard(spark, order + unnumbered)])
    placed = rows.select("order_number", F.spark_partition_id().alias("task"))
    assert rows.count() == len(order + unnumbered)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = {r[0]: r[1] for r in placed.groupBy("order_number").agg(F.count_distinct("task")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks["A"] == 1 and tasks["NONE"] > 1


def test_arriving_rows_are_compared_only_after_the_shuffle(spark):
    earlier, _, arriving = load_tables(spark, data_dir("sf0.001")).shards
    plan = plan_of(publish.new_rows(arriving, earlier))
    assert plan.count("Exchange ") == 1 and plan.rindex("Aggregate(") < plan.index("Exchange ")


def test_markups_are_sorted_as_counts_of_equal_lines(spark):
    plan = plan_of(profit.line_markup(load_tables(spark, data_dir("sf0.001"))))
    sort, lines = plan.index("Exchange rangepartitioning"), plan.index("Exchange hashpartitioning(product_key")
    assert "functions=[partial_max" in plan[sort:lines]


def test_paired_totals_move_no_names_or_money_per_customer(spark):
    plan = plan_of(jobs.best_subcategory_per_year(spark, data_dir("sf0.001")))
    moved = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("customer_key" in keys for keys in moved)
    assert not any("customer_key" in keys and "subcategory_name" in keys for keys in moved)


def test_names_are_not_repeated_for_each_of_their_letters(spark, monkeypatch):
    plans = []

    def components(edges):
        plans.append(plan_of(edges))
        return edges.selectExpr("a AS node", "b AS root")

    monkeypatch.setattr(identities, "connected_components", components)
    identities.customer_identities(load_tables(spark, data_dir("sf0.001")).customers)
    carried = re.findall(r", \[([^\[\]]*)\], false, \[form#", plans[0])
    assert carried and not any("name#" in columns for columns in carried)


def test_merged_partitions_are_bounded_and_smaller_settings_stay(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        for given, kept in (("64MB", MERGED_PARTITION_BYTES), ("1000", 1000)):
            spark.conf.set(name, given)
            load_tables(spark, data_dir("sf0.001"))
            assert int(spark.conf.get(name).rstrip("b")) == kept
    finally:
        spark.conf.set(name, before)
