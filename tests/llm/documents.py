"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    rows = [(first + k, t, "en", f"host{k % 3}", None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


LONG = words(400, 1)

# Null and empty texts, blanks, odd characters, a very long text, exact and near copies.
ODD_TEXTS = [None, "", " \n\t ", "one", "日本語 テスト 😀 ՘x é ü", LONG, LONG, LONG.replace(" ", "\n", 5), words(30_000, 2), "a " * 300, "'s'll <|endoftext|> x\r\n  y"]


def odd_documents(spark: SparkSession) -> DataFrame:
    """:data:`ODD_TEXTS`, a repeated row, a row of nulls, and extra columns named like working columns."""
    docs = documents(spark, ODD_TEXTS)
    nulls = spark.createDataFrame([(None, None, None, None, None)], SCHEMA)
    repeated = docs.union(docs.filter("doc_id = 5")).union(nulls)
    return repeated.selectExpr("*", "doc_id % 2 as size", "'x' as row", "1 as host", "2 as fp", "3 as block", "4 as shard", "'k' as text_key", "5 as sketch", "6 as new_text")


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
