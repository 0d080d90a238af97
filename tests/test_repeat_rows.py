"""Rebuilding repeated rows from counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from spokewise.operators import copy_pieces, repeat_rows


def test_each_row_repeats_its_count_across_pieces(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 1), ("c", 0), ("d", None), ("e", -2), (None, 3)],
        "name string, n long",
    )
    got = repeat_rows(df, "n", piece=2)
    assert got.columns == ["name"]
    assert Counter(r.name for r in got.collect()) == Counter({"a": 5, "b": 1, None: 3})


def test_a_count_beyond_the_int_range_splits_into_bounded_pieces(spark):
    df = spark.createDataFrame([("hot", 5_000_000_123), ("cold", 1)], "name string, n long")
    pieces = [(r.name, r.copies) for r in copy_pieces(df, "n", piece=1_000_000_000).collect()]
    assert sorted(pieces) == [("cold", 1), ("hot", 123)] + [("hot", 1_000_000_000)] * 5


def test_ordered_copies_come_sorted_and_spread_over_partitions(spark):
    df = spark.createDataFrame([("b", 1), ("a", 4000), (None, 2), ("c", 3), ("d", None), ("e", 0)], "name string, n long")
    got = repeat_rows(df, "n", piece=10, order=[F.col("name").desc_nulls_last()])
    assert [r.name for r in got.collect()] == ["c"] * 3 + ["b"] + ["a"] * 4000 + [None] * 2
    assert got.where("name = 'a'").select(F.spark_partition_id()).distinct().count() > 1
