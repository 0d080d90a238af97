"""How customers come back: segments, waiting times, follow-up products and the value of each quarter's new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import line_profit, line_revenue, ratio_double, round_half_away, to_double
from spokewise.plans import sql_text as sql
from spokewise.plans.datasets import sales_lines, shard_columns
from spokewise.sources.tables import RetailTables

SCORES = 5

# Values are first counted in spans of this many, so that no task orders all of them.
SPAN = 1_000_000


def score_cuts(values: DataFrame) -> DataFrame:
    """``measure`` and ``cuts``: the least value of each score from 2 on.

    ``values`` has a long ``value`` for each ``measure`` and customer. A value's score
    is 1 plus the whole part of 5 times the share of customers with a lower one.
    Equal values are counted together; those counts are added up within spans of
    values, and span by span.
    """
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn("span", F.floor(F.col("value") / SPAN))
    spans = counts.groupBy("measure", "span").agg(F.sum("n").alias("of_span"))
    before = F.sum("of_span").over(Window.partitionBy("measure").orderBy("span")) - F.col("of_span")
    placed = spans.select("measure", "span", before.alias("before"), F.sum("of_span").over(Window.partitionBy("measure")).alias("everyone"))
    within = F.sum("n").over(Window.partitionBy("measure", "span").orderBy("value")) - F.col("n")
    lower = counts.withColumn("within", within).join(placed, ["measure", "span"])
    score = F.call_function("div", SCORES * (F.col("before") + F.col("within")), F.col("everyone"))
    starts = lower.groupBy("measure", score.alias("score")).agg(F.min("value").alias("start"))
    # A score that stays unused begins where the next one does.
    wanted = F.explode(F.sequence(F.lit(1), F.col("score"))).alias("wanted")
    cuts = starts.where("score > 0").select("measure", "start", wanted).groupBy("measure", "wanted").agg(F.min("start").alias("start"))
    return cuts.groupBy("measure").agg(F.collect_list("start").alias("cuts"))


def customer_segments(tables: RetailTables) -> DataFrame:
    """Every buying customer with scores from 1 to 5 for how recently, how often and for how much they bought."""
    products = tables.small("products", tables.products.select("product_key", "product_price"))
    lines = sales_lines(tables).where("customer_key is not null").join(products, "product_key")
    bought = lines.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("order_count"),
        round_half_away(F.coalesce(F.sum(line_revenue()), F.lit(0)), 3).cast("decimal(38,3)").alias("revenue"),
    )
    buyers = bought.join(tables.customers.select("customer_key").distinct(), "customer_key")
    measures = {
        "recency": F.coalesce(F.unix_date("last_order_date"), F.lit(-(2**31))).cast("long"),
        "frequency": F.col("order_count"),
        "revenue": (F.col("revenue") * 1000).cast("long"),
    }
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])).alias("m")
    cuts = score_cuts(buyers.select(each).select("m.*"))
    by_measure = cuts.agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts")))).scalar()
    none = F.array().cast("array<long>")
    scored = buyers.select("*", *[F.coalesce(by_measure[name], none).alias(f"{name}_cuts") for name in measures])
    score = lambda name: (1 + F.size(F.filter(f"{name}_cuts", lambda cut: cut <= measures[name]))).alias(f"{name}_score")
    return scored.select("customer_key", "last_order_date", "order_count", to_double("revenue").alias("revenue"), *map(score, measures))


def _purchase_days(tables: RetailTables) -> DataFrame:
    return shard_columns(tables, "customer_key", "order_date").where("customer_key is not null and order_date is not null").distinct()


def time_to_next_purchase(tables: RetailTables) -> DataFrame:
    """After how many days customers buy again, with purchases that nothing has followed yet counted as open.

    A survival curve: of the purchase days followed for so many days or more, some
    were followed by the next one exactly then. A customer has at most one purchase
    day for each calendar day, so the windows stay small.
    """
    following = F.lead("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    followed = _purchase_days(tables).withColumn("next", following).groupBy("order_date", "next").agg(F.count("*").alias("n"))  # at most a row for each two days
    last = followed.agg(F.max("order_date").alias("last")).scalar()
    days = F.datediff(F.coalesce("next", last), "order_date").alias("days")
    totals = followed.groupBy(days).agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("n"))), F.lit(0)).alias("returned"))
    at_risk = totals.select("days", "returned", F.sum("n").over(Window.orderBy(F.desc("days"))).alias("at_risk")).where("returned > 0")
    waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", (100 * waiting).alias("waiting_pct"))


def next_purchases(tables: RetailTables) -> DataFrame:
    """Which products follow a product on the customer's next purchase day, and how much more often than usual.

    A purchase day holds each product once, so its pairs are bounded by the
    product table, and pairs of one customer are merged before they are shuffled.
    """
    known = tables.small("products", tables.products.select("product_key"))
    rows = shard_columns(tables, "customer_key", "order_date", "product_key").where("customer_key is not null and order_date is not null")
    days = rows.join(known, "product_key").groupBy("customer_key", "order_date").agg(F.collect_set("product_key").alias("products"))
    in_order = Window.partitionBy("customer_key").orderBy("order_date")
    sequence = days.select("customer_key", "products", F.lead("products").over(in_order).alias("following")).where("following is not null")
    each = sequence.select("customer_key", "following", F.explode("products").alias("product_key"))
    pairs = each.select("customer_key", "product_key", F.explode("following").alias("next_product_key")).distinct()
    together = pairs.groupBy("product_key", "next_product_key").agg(F.count("*").alias("customer_count"))
    buyers = lambda products, name, n: sequence.select("customer_key", F.explode(products).alias(name)).distinct().groupBy(name).agg(F.count("*").cast("double").alias(n))
    returning = sequence.agg(F.count_distinct("customer_key").cast("double").alias("n")).scalar()
    before, after = buyers("products", "product_key", "before"), buyers("following", "next_product_key", "after")
    both = together.join(tables.small("products", before), "product_key").join(tables.small("products", after), "next_product_key")
    pct = 100 * F.col("customer_count") / F.col("before")
    return both.select("product_key", "next_product_key", "customer_count", pct.alias("pct"), (pct / (100 * F.col("after") / returning)).alias("lift"))


def cohort_value(tables: RetailTables) -> DataFrame:
    """For the customers won in each quarter, how many still buy and how much profit each has brought, quarter by quarter."""
    products = tables.small("products", tables.products.select("product_key", "product_price", "product_cost"))
    lines = sales_lines(tables).where("customer_key is not null and order_date is not null").join(products, "product_key")
    quarter = F.trunc("order_date", "quarter").alias("quarter")
    active = lines.groupBy("customer_key", quarter).agg(F.coalesce(F.sum(line_profit()), F.lit(0)).alias("profit"))
    won = active.withColumn("cohort", F.min("quarter").over(Window.partitionBy("customer_key")))
    found = won.groupBy("cohort", "quarter").agg(F.count("*").alias("buyers"), F.sum("profit").alias("profit"))  # a row for each two quarters
    last = found.agg(F.max("quarter").alias("last")).scalar()
    sizes = found.where("cohort = quarter").select("cohort", F.col("buyers").alias("customer_count"))
    every = sizes.select("*", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 3 MONTH"))).alias("quarter")).join(found, ["cohort", "quarter"], "left")
    so_far = F.sum(F.coalesce("profit", F.lit(0))).over(Window.partitionBy("cohort").orderBy("quarter"))
    return every.select(
        "cohort",
        F.floor(F.months_between("quarter", "cohort") / 3).cast("int").alias("quarters_since"),
        "customer_count",
        (100 * F.coalesce("buyers", F.lit(0)) / F.col("customer_count")).alias("active_pct"),
        ratio_double(so_far, "customer_count").alias("profit_per_customer"),
    )


# Reference SQL (DuckDB) stating what each report returns; see ``sql_text``.

CUSTOMER_SEGMENTS_SQL = sql.statement(
    """bought AS (
  SELECT customer_key, max(order_date) AS last_order_date, count(DISTINCT order_number) AS order_count, round(coalesce(sum(revenue), 0), 3) AS revenue
  FROM priced WHERE customer_key IN (SELECT customer_key FROM customers) GROUP BY 1)""",
    body="""
SELECT customer_key, last_order_date, order_count, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM bought""",
)

TIME_TO_NEXT_PURCHASE_SQL = sql.statement(
    "days AS (SELECT DISTINCT customer_key, order_date FROM shard_rows WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)",
    "followed AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS next, (SELECT max(order_date) FROM days) AS last FROM days)",
    "waits AS (SELECT coalesce(next, last) - order_date AS days, next IS NOT NULL AS closed FROM followed)",
    "totals AS (SELECT days, count(*) AS n, count(*) FILTER (closed) AS returned FROM waits GROUP BY 1)",
    "risks AS (SELECT days, returned, sum(n) OVER (ORDER BY days DESC) AS at_risk FROM totals)",
    body="""
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       100 * product(1 - returned / at_risk) OVER (ORDER BY days) AS waiting_pct
FROM risks WHERE returned > 0""",
)

NEXT_PURCHASES_SQL = sql.statement(
    """bought AS (
  SELECT DISTINCT customer_key, order_date, product_key FROM shard_rows
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND product_key IN (SELECT product_key FROM products))""",
    "placed AS (SELECT *, dense_rank() OVER (PARTITION BY customer_key ORDER BY order_date) AS day FROM bought)",
    "lasts AS (SELECT customer_key, max(day) AS days FROM placed GROUP BY 1)",
    "pairs AS (SELECT a.product_key, b.product_key AS next_product_key, count(DISTINCT a.customer_key) AS n FROM placed a JOIN placed b ON a.customer_key = b.customer_key AND b.day = a.day + 1 GROUP BY 1, 2)",
    "before AS (SELECT product_key, count(DISTINCT p.customer_key) AS n FROM placed p JOIN lasts l ON p.customer_key = l.customer_key AND p.day < l.days GROUP BY 1)",
    "after AS (SELECT product_key, count(DISTINCT customer_key) AS n FROM placed WHERE day > 1 GROUP BY 1)",
    body="""
SELECT p.product_key, p.next_product_key, p.n AS customer_count, 100::DOUBLE * p.n / b.n AS pct,
       (p.n::DOUBLE / b.n) / (a.n::DOUBLE / (SELECT count(*) FROM lasts WHERE days > 1)) AS lift
FROM pairs p JOIN before b ON p.product_key = b.product_key JOIN after a ON p.next_product_key = a.product_key""",
)

COHORT_VALUE_SQL = sql.statement(
    "dated AS (SELECT customer_key, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, profit FROM priced WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)",
    "won AS (SELECT customer_key, min(quarter) AS cohort FROM dated GROUP BY 1)",
    "grid AS (SELECT c.cohort, q.quarter, c.n FROM (SELECT cohort, count(*) AS n FROM won GROUP BY 1) c JOIN (SELECT CAST(unnest(generate_series((SELECT min(quarter) FROM dated), (SELECT max(quarter) FROM dated), INTERVAL 3 MONTH)) AS DATE) AS quarter) q ON q.quarter >= c.cohort)",
    body="""
SELECT g.cohort, CAST(date_diff('quarter', g.cohort, g.quarter) AS INTEGER) AS quarters_since, g.n AS customer_count,
       100::DOUBLE * count(DISTINCT d.customer_key) FILTER (d.quarter = g.quarter) / g.n AS active_pct,
       CAST(coalesce(sum(d.profit), 0) AS DOUBLE) / g.n AS profit_per_customer
FROM grid g JOIN won w ON w.cohort = g.cohort JOIN dated d ON d.customer_key = w.customer_key AND d.quarter <= g.quarter
GROUP BY g.cohort, g.quarter, g.n""",
)
