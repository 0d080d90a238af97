"""Written outputs: consolidation, shard appends, the dashboard feed and the shard intake."""

from __future__ import annotations

import os
from datetime import date

import fixture
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokewise.plans import publish, quality
from spokewise.sources import LayoutError, RetailTables
from spokewise.streaming import start_shard_intake


def row_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def distinct_fixture_rows(spark):
    return row_set(fixture.shard(spark, fixture.SALES).distinct())


def test_consolidation_keeps_each_distinct_row_once(spark, scratch):
    t = fixture.tables(spark)
    table = f"{scratch}/sales"
    got = publish.consolidate_sales(t, table)
    assert row_set(got) == distinct_fixture_rows(spark)
    assert got.count() == 8


def test_consolidation_matches_columns_by_name_and_keeps_extras(spark, scratch):
    shards = [fixture.shard(spark, rows) for rows in fixture.by_year(fixture.SALES)]
    reordered = shards[0].select(*reversed(shards[0].columns)).withColumn("batch", F.lit("first"))
    t = fixture.tables(spark, shards=[reordered, *shards[1:]])
    got = publish.consolidate_sales(t, f"{scratch}/sales")
    assert got.columns[-1] == "batch"
    assert got.where(F.col("batch") == "first").count() == 3
    assert got.count() == 8


def test_missing_column_or_incompatible_type_fails(spark):
    shard = fixture.shard(spark, fixture.SALES)
    with pytest.raises(LayoutError, match="missing column"):
        fixture.tables(spark, shards=[shard.drop("order_quantity")]).shards
    with pytest.raises(LayoutError, match="incompatible"):
        fixture.tables(spark, shards=[shard.withColumn("order_quantity", F.col("order_quantity").cast("string"))]).shards


def test_narrower_integer_types_are_widened(spark):
    shard = fixture.shard(spark, fixture.SALES).withColumn("product_key", F.col("product_key").cast("int"))
    t = fixture.tables(spark, shards=[shard])
    assert dict(t.shards[0].dtypes)["product_key"] == "bigint"


def test_append_merges_new_rows_once_and_reruns_change_nothing(spark, scratch):
    shards = [fixture.shard(spark, rows) for rows in fixture.by_year(fixture.SALES)]
    table = f"{scratch}/sales"
    publish.consolidate_sales(fixture.tables(spark, shards=shards[:2]), table)
    for shard in (shards[2], shards[2], shards[1]):
        assert row_set(publish.append_shard(spark, table, shard)) == distinct_fixture_rows(spark)


def test_append_restarted_after_a_stop_loses_and_repeats_nothing(spark, scratch):
    shards = [fixture.shard(spark, rows) for rows in fixture.by_year(fixture.SALES)]
    table = f"{scratch}/sales"
    publish.append_shard(spark, table, shards[0])
    publish.append_shard(spark, table, shards[1])
    # A stop after some of the new files were moved into the table.
    shards[2].limit(1).write.mode("append").parquet(table)
    assert row_set(publish.append_shard(spark, table, shards[2])) == distinct_fixture_rows(spark)


def test_append_treats_null_as_equal_to_null(spark, scratch):
    rows = [(None, "N", 1, None, None, 1, None)]
    table = f"{scratch}/sales"
    publish.consolidate_sales(fixture.tables(spark, shards=[fixture.shard(spark, rows)]), table)
    assert publish.append_shard(spark, table, fixture.shard(spark, rows + rows)).count() == 1


def test_append_with_extra_columns_on_either_side_equals_the_union_of_all_columns(spark, scratch):
    first, second = (fixture.shard(spark, rows) for rows in (fixture.SALES[:5], fixture.SALES[3:]))
    for k, (old, new) in enumerate([(first.withColumn("batch", F.lit("a")), second), (first, second.withColumn("batch", F.lit("b")))]):
        table = f"{scratch}/sales{k}"
        publish.consolidate_sales(fixture.tables(spark, shards=[old]), table)
        publish.append_shard(spark, table, new)
        expected = row_set(old.unionByName(new, allowMissingColumns=True).distinct().select(*publish.read_sales(spark, table).columns))
        assert row_set(publish.read_sales(spark, table)) == expected
        assert row_set(publish.append_shard(spark, table, new)) == expected


KINDS = [("year", "int"), ("month", "int"), ("region", "string"), ("category_name", "string"), ("units", "bigint"), ("revenue", "double"), ("cost", "double"), ("profit", "double")]


def test_dashboard_feed_without_rows_or_dates(spark, scratch):
    empty = publish.publish_dashboard_feed(fixture.tables(spark, shards=[fixture.shard(spark, [])]), f"{scratch}/empty")
    assert empty.dtypes == KINDS and empty.count() == 0
    undated = fixture.shard(spark, fixture.SALES).withColumn("order_date", F.lit(None).cast("date"))
    got = publish.publish_dashboard_feed(fixture.tables(spark, shards=[undated]), f"{scratch}/undated")
    assert got.dtypes == KINDS and got.where("year is null").count() == got.count() > 0


def test_dashboard_feed_is_partitioned_by_year_and_the_same_on_rerun(spark, scratch):
    t = fixture.tables(spark)
    first, second = (row_set(publish.publish_dashboard_feed(t, f"{scratch}/feed{k}")) for k in (1, 2))
    assert first == second
    assert sorted(p for p in os.listdir(f"{scratch}/feed1") if p.startswith("year=")) == ["year=2015", "year=2016", "year=2017"]
    by_key = {(r[0], r[1], r[2], r[3]): r[4:] for r in first}
    assert by_key[(2016, 3, "South", "Vehicles")] == (2, 200.0, 120.0, 80.0)
    assert by_key[(2016, 3, "North", "Vehicles")] == (2, 200.0, 120.0, 80.0)


def test_a_refreshed_feed_equals_a_new_one_and_writes_only_touched_months(spark, scratch):
    late = (date(2015, 12, 5), "L", 1, 3, 2, 1, 4)
    undated = (None, "N", 2, 1, 1, 1, 1)
    unknown = (date(2016, 1, 20), "U", 99, 1, 1, 1, 1)  # touches no month, because the feed has no unknown products
    arriving = fixture.shard(spark, [*fixture.SALES[2:], late, undated, unknown])
    earlier = fixture.tables(spark, shards=[fixture.shard(spark, fixture.SALES[:7])])
    publish.publish_dashboard_feed(earlier, f"{scratch}/first")
    feed = publish.refresh_feed(earlier, arriving, [f"{scratch}/first"], f"{scratch}/second")
    both = earlier.with_shards([*earlier.shards, arriving])
    assert row_set(publish.read_feed(spark, feed).drop("version")) == row_set(publish.feed_rows(both))
    written = spark.read.schema(publish.FEED_SCHEMA).parquet(f"{scratch}/second").select("year", "month").distinct()
    assert row_set(written) == sorted([(2015, 12), (2017, 2), (None, None)], key=str)
    assert publish.refresh_feed(both, arriving, feed, f"{scratch}/third") == feed


def _land(spark, rows, folder):
    fixture.shard(spark, rows).coalesce(1).write.mode("errorifexists").parquet(folder)


def test_streaming_intake_merges_arriving_files_once(spark, scratch):
    by_year = fixture.by_year(fixture.SALES)
    table = f"{scratch}/sales"
    _land(spark, by_year[0], f"{scratch}/landing/2015")
    _land(spark, by_year[1], f"{scratch}/landing/2016")
    checkpoint = f"{scratch}/intake-checkpoint"

    def run(checkpoint_dir=checkpoint):
        query = start_shard_intake(spark, f"{scratch}/landing/*", table, checkpoint_dir)
        query.awaitTermination(300)
        assert query.exception() is None

    run()
    first_two = row_set(fixture.shard(spark, by_year[0] + by_year[1]).distinct())
    assert row_set(publish.read_sales(spark, table)) == first_two
    run()
    assert row_set(publish.read_sales(spark, table)) == first_two
    _land(spark, by_year[2], f"{scratch}/landing/2017")
    run()
    assert row_set(publish.read_sales(spark, table)) == distinct_fixture_rows(spark)
    # A lost checkpoint replays every file; the merge still adds nothing twice.
    run(f"{scratch}/intake-checkpoint-2")
    assert row_set(publish.read_sales(spark, table)) == distinct_fixture_rows(spark)


def test_streaming_intake_checks_each_file_and_keeps_extra_columns(spark, scratch):
    shard, table = fixture.shard(spark, fixture.SALES), f"{scratch}/sales"
    shard.withColumn("batch", F.lit("x")).coalesce(1).write.parquet(f"{scratch}/landing/one")
    start_shard_intake(spark, f"{scratch}/landing/*", table, f"{scratch}/checkpoint").awaitTermination(300)
    assert publish.read_sales(spark, table).where("batch = 'x'").count() == 8
    shard.drop("order_quantity").coalesce(1).write.parquet(f"{scratch}/landing/two")
    with pytest.raises(StreamingQueryException, match="missing column"):
        start_shard_intake(spark, f"{scratch}/landing/*", table, f"{scratch}/checkpoint").awaitTermination(300)
    assert publish.read_sales(spark, table).count() == 8


def test_rows_of_unknown_products_are_set_aside(spark, scratch):
    t = fixture.tables(spark)
    named = t.with_shards(t.shards, ["lines_2015", "lines_2016", "lines_2017"])
    report = {(r[0], r[1]): r[2] for r in quality.sales_quality_report(named, f"{scratch}/quarantine").collect()}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine").select("order_number", "shard_year").collect()] == [("F", 2017)]
    assert (report[2015, "rows"], report[2015, "exact_copies"], report[2017, "unknown_product_key"], report[2016, "late"]) == (4, 1, 1, 0)
    assert len(report) == 3 * len(quality.CHECKS)


def test_tables_are_read_only_when_used(spark):
    def fail():
        raise AssertionError("customers should not be read")

    t = fixture.tables(spark)
    lazy = RetailTables(t.shards, t.products, fail, t.subcategories, t.categories, t.territories)
    from spokewise.plans import categories

    assert categories.revenue_by_category(lazy).count() == 2


GRAIN_REPORTS = (
    "units_by_year",
    "orders_by_year",
    "revenue_by_year",
    "revenue_by_region",
    "revenue_by_region_by_line",
    "customers_by_region",
    "top_customers_by_orders",
    "single_order_customers",
    "inactive_customers",
    "single_unit_buyers",
    "trailing_three_months",
    "profit_band_counts",
)
