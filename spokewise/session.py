"""Session settings and the shared folder for written outputs."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these reports: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Shuffled bytes per partition, and the largest input split. A shuffle has one
# block for each input split and partition, so for very large inputs both must be
# large, or the blocks become too many and too small to fetch.
TARGET_PARTITION_BYTES = 2 * 1024**3
SMALL_SPLIT_BYTES = 128 * 1024**2
LARGE_SPLIT_BYTES = 1024**3
LARGE_INPUT_BYTES = 1024**4


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for reports over ``input_bytes`` of shards.

    The largest shuffle in every report is the deduplication of the sales lines,
    which moves about as much as the line columns scanned, and spills to disk
    where a partition outgrows memory. Adaptive execution merges partitions that
    turn out small. For 100 TB this gives about 51,000 partitions; with splits of
    :func:`input_split_for` that is 5 x 10^9 blocks of some 20 KB.
    """
    return max(minimum, math.ceil(input_bytes / target_bytes))


def input_split_for(input_bytes: int) -> int:
    """``spark.sql.files.maxPartitionBytes``: larger splits from a terabyte on."""
    return LARGE_SPLIT_BYTES if input_bytes >= LARGE_INPUT_BYTES else SMALL_SPLIT_BYTES


def build_session(
    master: str | None = None,
    app_name: str = "spokewise",
    input_bytes: int | None = None,
    **conf: str,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots as ``__`` in keys).

    With ``input_bytes`` (the size of the sales shards) the shuffle partitions
    and input splits are sized for it unless ``conf`` sets them.
    """
    if input_bytes is not None:
        sizes = {
            "spark__sql__shuffle__partitions": str(shuffle_partitions_for(input_bytes)),
            "spark__sql__files__maxPartitionBytes": str(input_split_for(input_bytes)),
        }
        conf = {**sizes, **conf}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Merged shuffle partitions of sales keys, as shuffled. In memory they take 20 to 50 times as much.
MERGED_PARTITION_BYTES = 2 * 1024**2


def bound_partitions(spark: SparkSession) -> None:
    """Let Spark merge shuffle partitions only up to :data:`MERGED_PARTITION_BYTES` for the rest of the session.

    Its default of 64 MB is measured on compressed data. Dates and keys compress so
    well that a task would then aggregate gigabytes. Smaller settings stay if they
    are plain numbers.
    """
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    now = spark.conf.get(name).rstrip("b")
    if not now.isdigit() or not 0 < int(now) <= MERGED_PARTITION_BYTES:
        spark.conf.set(name, str(MERGED_PARTITION_BYTES))


def output_root(spark: SparkSession) -> str:
    """The shared folder for written outputs, ``spark.checkpoint.dir``.

    Only a local session may go without one and then uses its SQL warehouse
    folder. On a cluster that folder can be the driver's own disk, which the
    executors do not share, so there the setting is required.
    """
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    The folder is ``spark.checkpoint.dir``. Only a local session may go without
    one and then gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return df.checkpoint()
