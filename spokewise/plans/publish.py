"""Written outputs: the consolidated sales table, shard appends and the dashboard feed.

Every output is a plain Parquet folder. The consolidated table is one folder that
grows by appended files. The feed is a list of folders, held by the caller: a
refresh writes the changed months to a new folder, and readers take each month
from the last folder that has it. Nothing that was written before is changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import period_columns, to_double
from spokewise.operators import LINE_COLUMNS, TERRITORY_LINE_COLUMNS, distinct_lines, priced_totals, product_dimension, union_shards
from spokewise.plans import sql_text as sql
from spokewise.plans.datasets import territory_sales_lines, with_regions
from spokewise.sources.schemas import SHARD
from spokewise.sources.tables import RetailTables, conform

FEED_COLUMNS = ("year", "month", "region", "category_name", "units", "revenue", "cost", "profit")
FEED_SCHEMA = "year int, month int, region string, category_name string, units bigint, revenue double, cost double, profit double"


class FeedCheckError(RuntimeError):
    """The feed read back differs from the feed that was written."""


def in_date_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by date, so that a written file spans few dates and a date filter skips the others."""
    return rows.repartitionByRange("order_date", "order_number")


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a consolidated table; a column that some of its files lack is NULL there."""
    return spark.read.option("mergeSchema", True).parquet(folder)


def consolidate_sales(tables: RetailTables, folder: str) -> DataFrame:
    """Write every distinct shard row to the new ``folder`` and read it back.

    The shards were checked against the declared layout when loaded; columns
    are matched by name and extra columns are kept. Equal rows have equal dates,
    so the shuffle that orders the files also brings the copies together.
    """
    rows = in_date_order(union_shards(tables.shards)).distinct()
    rows.sortWithinPartitions("order_date", "order_number").write.parquet(folder)
    return read_sales(tables.spark, folder)


def write_grains(tables: RetailTables, root: str) -> RetailTables:
    """Write the consolidated grains once and return tables whose reports read them.

    Each grain is a new folder under ``root``: every distinct row, then from those
    the lines with their territory, then from these the five-column lines. Only the
    first reads the shards. Reports on the returned tables read the written grains,
    so each report's lineage starts at a written table. ``root`` should be on storage
    shared by the cluster, such as the folder named by ``spark.checkpoint.dir``.
    """
    root = root.rstrip("/")
    written = {"all_rows": consolidate_sales(tables, f"{root}/all_rows")}
    finer = "all_rows"
    for name, columns in (("territory_sales_lines", TERRITORY_LINE_COLUMNS), ("sales_lines", LINE_COLUMNS)):
        distinct_lines([written[finer]], columns).write.parquet(f"{root}/{name}")
        written[name] = tables.spark.read.parquet(f"{root}/{name}")
        finer = name
    return tables.with_grains(written)


def _within_dates_of(shard: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``existing`` that can equal a row of ``shard`` by their date; the bounds reach the Parquet scan."""
    first, last = shard.agg(F.min("order_date"), F.max("order_date")).first()
    missing = F.col("order_date").isNull()
    return existing.where(missing if first is None else missing | F.col("order_date").between(F.lit(first), F.lit(last)))


def new_rows(shard: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rows of ``shard`` that no row of ``existing`` equals in every column.

    NULL equals NULL, and a column that one side lacks is NULL there. Equal rows
    are brought together before they are compared, so that no task holds all rows
    of its input split in memory.
    """
    known = _within_dates_of(shard, existing)
    both = union_shards([shard.withColumn("_present", F.lit(False)), known.withColumn("_present", F.lit(True))])
    columns = [c for c in both.columns if c != "_present"]
    return both.repartition(*columns).groupBy(*columns).agg(F.max("_present").alias("_present")).where("not _present").select(*columns)


def append_shard(spark: SparkSession, folder: str, shard: DataFrame) -> DataFrame:
    """Add the rows of a newly arrived shard that the table in ``folder`` lacks, and read the table back.

    Running it again adds nothing, and after a stop at any point it adds what is
    missing. There should be one writer at a time; ``folder`` need not exist yet.
    """
    shard = conform(shard, SHARD, "arriving shard")
    try:
        existing = read_sales(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = shard.limit(0)
    in_date_order(new_rows(shard, existing)).write.mode("append").parquet(folder)
    return read_sales(spark, folder)


def _same_month(a: DataFrame, b: DataFrame) -> Column:
    return a["year"].eqNullSafe(b["year"]) & a["month"].eqNullSafe(b["month"])


def feed_rows(tables: RetailTables, months: DataFrame | None = None) -> DataFrame:
    """Monthly units, revenue, cost and profit per region and category (unrounded), if given only for ``months`` (year, month)."""
    lines = with_regions(tables, territory_sales_lines(tables)).select(
        "product_key", "order_quantity", "region", *period_columns(["year", "month"])
    )
    if months is not None:
        lines = lines.join(F.broadcast(months), _same_month(lines, months), "left_semi")  # a row for each month
    totals = priced_totals(tables, lines, ["year", "month", "region"], ["category_name"])
    return totals.select(
        "year",
        "month",
        "region",
        "category_name",
        "units",
        to_double("revenue").alias("revenue"),
        to_double("cost").alias("cost"),
        to_double("profit").alias("profit"),
    )


def write_feed(rows: DataFrame, folder: str) -> None:
    rows.write.partitionBy("year", "month").parquet(folder)


def read_feed(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The feed written to ``folders``, oldest first: each month as the last folder has it.

    ``version`` tells the folder by its place in the list, from 0.
    """
    parts = [spark.read.schema(FEED_SCHEMA).parquet(folder).select(*FEED_COLUMNS, F.lit(k).alias("version")) for k, folder in enumerate(folders)]
    if len(parts) == 1:
        return parts[0]
    rows = reduce(DataFrame.unionByName, parts)
    latest = rows.groupBy("year", "month").agg(F.max("version").alias("version"))  # a row for each month
    return rows.join(F.broadcast(latest), _same_month(rows, latest) & (rows["version"] == latest["version"]), "left_semi")


def publish_dashboard_feed(tables: RetailTables, folder: str) -> DataFrame:
    """Write the whole dashboard feed, partitioned by year and month, to the new ``folder`` and read it back.

    What is read back is compared row for row with what was written; a difference
    raises :class:`FeedCheckError`. The aggregate is small (one row per month, region
    and category), so it is kept in memory for that rather than computed again. The
    new folder takes the place of the one from the run before.
    """
    rows = feed_rows(tables).persist()
    try:
        write_feed(rows, folder)
        back = read_feed(tables.spark, [folder]).select(*FEED_COLUMNS)
        both = rows.withColumn("_n", F.lit(1)).unionByName(back.withColumn("_n", F.lit(-1)))
        if not both.groupBy(*FEED_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty():
            raise FeedCheckError(f"feed under {folder} differs from what was written")
    finally:
        rows.unpersist()
    return back


def touched_months(tables: RetailTables, arriving: DataFrame) -> DataFrame:
    """The months (year, month) for which ``arriving`` brings a line of the feed that the shards of ``tables`` lack."""
    fresh = new_rows(distinct_lines([arriving], TERRITORY_LINE_COLUMNS), territory_sales_lines(tables))
    known = product_dimension(tables, ["category_name"]).select("product_key")
    return with_regions(tables, fresh).join(known, "product_key", "left_semi").select(*period_columns(["year", "month"])).distinct()


def refresh_feed(tables: RetailTables, arriving: DataFrame, folders: Sequence[str], folder: str) -> list[str]:
    """Bring the feed in ``folders``, written from ``tables``, up to date with an ``arriving`` shard.

    Only months that its new lines touch are computed again, and written to the new
    ``folder``. Returns the folders that now make up the feed; without new lines
    these are the ones given.
    """
    months = touched_months(tables, arriving).persist()
    try:
        if months.isEmpty():
            return list(folders)
        write_feed(feed_rows(tables.with_shards([*tables.shards, arriving]), months), folder)
    finally:
        months.unpersist()
    return [*folders, folder]


# Reference SQL (DuckDB) stating what the written outputs hold; see ``sql_text``.

CONSOLIDATED_SALES_SQL = sql.statement(body="SELECT * FROM all_rows")

DASHBOARD_FEED_SQL = sql.statement(
    body="""
SELECT CAST(year(l.order_date) AS INTEGER) AS year, CAST(month(l.order_date) AS INTEGER) AS month,
       r.region, c.category_name, CAST(sum(l.order_quantity) AS BIGINT) AS units,
       CAST(sum(p.product_price * l.order_quantity) AS DOUBLE) AS revenue,
       CAST(sum(p.product_cost * l.order_quantity) AS DOUBLE) AS cost,
       CAST(sum((p.product_price - p.product_cost) * l.order_quantity) AS DOUBLE) AS profit
FROM territory_lines l
JOIN products p ON l.product_key = p.product_key
JOIN subcategories s ON p.subcategory_key = s.subcategory_key
JOIN categories c ON s.category_key = c.category_key
JOIN region_keys r ON l.territory_key = r.territory_key
GROUP BY 1, 2, 3, 4"""
)

FEED_REFRESH_SQL = f"""WITH feed AS ({DASHBOARD_FEED_SQL}),
earlier AS (SELECT {", ".join(TERRITORY_LINE_COLUMNS)} FROM order_lines_2015 UNION SELECT {", ".join(TERRITORY_LINE_COLUMNS)} FROM order_lines_2016),
fresh AS (SELECT {", ".join(TERRITORY_LINE_COLUMNS)} FROM order_lines_2017 EXCEPT SELECT * FROM earlier),
touched AS (
  SELECT DISTINCT year(l.order_date) AS year, month(l.order_date) AS month
  FROM fresh l JOIN territories t ON l.territory_key = t.sales_territory_key JOIN products p ON l.product_key = p.product_key
  JOIN subcategories s ON p.subcategory_key = s.subcategory_key JOIN categories c ON s.category_key = c.category_key)
SELECT f.*, EXISTS (SELECT 1 FROM touched t WHERE t.year IS NOT DISTINCT FROM f.year AND t.month IS NOT DISTINCT FROM f.month) AS refreshed
FROM feed f
"""
