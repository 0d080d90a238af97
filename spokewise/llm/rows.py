"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.session import cut_lineage, output_root

# Python workers wait for their next task beside the executor's heap. With the
# system's allocator they hand back what a batch of texts took; others keep it.
pa.set_memory_pool(pa.system_memory_pool())

# A word is a run of characters other than ASCII white space. On UTF-8 bytes
# this is what ``bytes.split()`` returns.
WORD_SQL = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def bound_batches(docs: DataFrame, rows: int = 1000, size: int = 16 * 1024**2) -> None:
    """Let Spark hand at most ``rows`` texts, and about ``size`` bytes, at once to Python for the rest of the session.

    Its default of 10,000 rows suits short values. Texts of many pages would take
    gigabytes beside the executor's heap. Smaller settings stay if they are plain numbers.
    """
    settings = docs.sparkSession.conf
    for name, most in (("spark.sql.execution.arrow.maxRecordsPerBatch", rows), ("spark.sql.execution.arrow.maxBytesPerBatch", size)):
        now = settings.get(name).rstrip("b")
        if not now.isdigit() or not 0 < int(now) <= most:
            settings.set(name, str(most))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Each row as one struct ``row`` beside the named working columns.

    Working columns then never clash with columns of ``docs``;
    ``select("row.*")`` gives the rows back.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from the struct ``row``, with a new ``text`` and its length as ``n_chars``."""
    new = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return rows.withColumn("new_text", text).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, for results of which later steps read some columns."""
    folder = f"{output_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Tables of up to so many rows are sent to every executor; larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000


def sent_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, computed once and marked for broadcast if it has at most ``rows`` rows (:data:`BROADCAST_ROWS`)."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= (BROADCAST_ROWS if rows is None else rows) else df
