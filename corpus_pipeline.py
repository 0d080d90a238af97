"""A corpus pipeline: filter, drop near copies, remove personal data, mix, encode.

Every stage takes the rows that the one before it wrote and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm import bpe_codec, line_rules, mixing, personal_data, simhash
from spokewise.llm.queries import MIX_WEIGHTS, vocabulary_path
from spokewise.llm.rows import read_documents
from spokewise.session import output_root


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that many documents of a host share."""
    return line_rules.keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, distance=3)


def personal_data_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    return personal_data.remove_personal_data(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.mix(docs, weigh=mixing.cycled_weights(MIX_WEIGHTS))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and token ids of every row."""
    return bpe_codec.encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("personal data", personal_data_removal),
    ("source mixing", source_mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared folder and read again."""
    out = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, folder)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
