"""Merge sales shard files into the consolidated table as they arrive.

A Structured Streaming file source watches a landing folder; each micro-batch
of new files is merged with :func:`~spokewise.plans.publish.append_shard`,
which adds only rows that the table lacks. The stream's checkpoint records which
files were merged. If a batch is replayed after a failure, the merge finds the
rows that it had written and adds the others, so the table never holds a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators import union_shards
from spokewise.plans.publish import append_shard
from spokewise.sources.schemas import SHARD
from spokewise.sources.tables import conform

# What the stream carries: one row for each arriving file, never its content.
FILES = "path string, modificationTime timestamp, length long, content binary"


def start_shard_intake(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_batch: int = 100,
) -> StreamingQuery:
    """Start merging Parquet shard files that land under ``landing`` into the consolidated table in folder ``table``.

    The stream lists arriving files; each is then read with its own stored
    schema and checked against the declared layout. A missing column raises
    :class:`~spokewise.sources.LayoutError` and stops the query; extra columns are
    kept. ``checkpoint`` must be on storage shared by the cluster. With ``once``
    the query merges every file present at start and stops (``availableNow``);
    otherwise it keeps watching.
    """
    reader = spark.readStream.format("binaryFile").schema(FILES).option("maxFilesPerTrigger", max_files_per_batch)
    arriving = reader.option("pathGlobFilter", "*.parquet").load(landing).select("path")

    def merge(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(row.path for row in batch.collect())  # max_files_per_batch at most
        if paths:
            append_shard(spark, table, union_shards([conform(spark.read.parquet(p), SHARD, p) for p in paths]))

    writer = arriving.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
