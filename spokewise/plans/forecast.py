"""Looking ahead: units by category and likely buyers, each tested on the last three known months.

Forecasts for the test months use nothing from them, so their error shows what to
expect of the months to come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators import product_dimension
from spokewise.plans.datasets import sales_lines, shard_columns
from spokewise.sources.tables import RetailTables

AHEAD = 3


def units_forecast(tables: RetailTables) -> DataFrame:
    """Units of each category in the last three known months and the next three, with a forecast for all six.

    A forecast is the figure of a year before, scaled by how the last three months
    compare with the same months a year before. Without such a year it is the mean of
    the last three months. Returns may outweigh sales, but no forecast is below 0.
    """
    lines = sales_lines(tables).where("order_date is not null").groupBy("product_key", F.trunc("order_date", "month").alias("sold")).agg(F.sum("order_quantity").alias("units"))
    monthly = lines.join(product_dimension(tables, ["category_name"]), "product_key").groupBy("category_name", "sold").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    last = monthly.agg(F.max("sold").alias("last")).scalar()
    # Three forecasts start after the month before the test, three after the last month.
    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("ahead"), F.lit(0 if k > 0 else -AHEAD).alias("known")) for k in range(1 - AHEAD, AHEAD + 1)])).alias("s")
    wanted = monthly.select("category_name").distinct().select("category_name", steps).select("category_name", F.add_months(last, F.col("s.ahead")).alias("month"), F.add_months(last, F.col("s.known")).alias("known"))

    def total(first: Column, to: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("sold").between(first, to), F.col("units"))), F.lit(0))

    month, known = F.col("month"), F.col("known")
    back = lambda date, n: F.add_months(date, -n)
    figures = wanted.join(monthly, "category_name").groupBy("category_name", "month", "known").agg(
        total(month, month).alias("units"),
        total(back(month, 12), back(month, 12)).alias("year_before"),
        total(back(known, AHEAD - 1), known).alias("recent"),
        total(back(known, AHEAD + 11), back(known, 12)).alias("recent_before"),
    )
    scaled = F.col("year_before") * F.try_divide(F.col("recent"), F.col("recent_before"))
    return figures.select("category_name", "month", F.when(month <= last, F.col("units")).alias("units"), F.greatest(F.coalesce(scaled, F.col("recent") / AHEAD), F.lit(0.0)).alias("forecast"))


MOST_DAYS = 12

# A group of customers counts as if it had so many more, who buy as often as all do.
PRIOR = 20


def _habit(days: str, last: str, at: Column) -> list[Column]:
    """A customer's group: number of purchase days, and whether the last one is within half a year of ``at``."""
    return [F.least(F.col(days), F.lit(MOST_DAYS)).alias("days"), (F.col(last) >= F.add_months(at, -6)).alias("recent")]


def likely_buyers(tables: RetailTables) -> DataFrame:
    """The chance that each customer buys in the last three known months, and in the next three.

    Customers are grouped by how often and how lately they bought. A group's chance
    is the share of it that bought in the three months before the period. It is
    raised or lowered by the season: by how purchases changed between the same two
    quarters a year before.
    """
    bought = shard_columns(tables, "customer_key", "order_date").where("customer_key is not null and order_date is not null")
    rows = bought.repartition("customer_key", "order_date").distinct()  # few copies meet before the shuffle, so no task looks for them there
    days = rows.join(tables.customers.select("customer_key").distinct(), "customer_key")
    by_month = days.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.count("*").alias("n"))
    last = by_month.agg(F.max("month").alias("last")).scalar()
    start = lambda k: F.add_months(last, 1 + AHEAD * k)  # of the period k quarters after the last month
    before = lambda k: F.col("order_date") < start(k)
    customers = days.groupBy("customer_key").agg(
        *[F.count_if(before(k)).alias(f"days_{-k}") for k in (-2, -1, 0)],
        *[F.max(F.when(before(k), F.col("order_date"))).alias(f"last_{-k}") for k in (-2, -1, 0)],
    )

    def season(k: int) -> Column:
        of = lambda j: F.sum(F.when((F.col("month") >= F.add_months(start(j), -12)) & (F.col("month") < F.add_months(start(j + 1), -12)), F.col("n")))
        return F.coalesce(F.least(F.greatest(by_month.agg(F.try_divide(of(k), of(k - 1)).alias("change")).scalar(), F.lit(0.2)), F.lit(5.0)), F.lit(1.0))

    def period(k: int) -> DataFrame:
        now, then = -k, 1 - k
        bought = (F.col(f"days_{now}") > F.col(f"days_{then}")).cast("double")
        learned = customers.where(F.col(f"days_{then}") > 0).groupBy(*_habit(f"days_{then}", f"last_{then}", start(k - 1))).agg(F.sum(bought).alias("bought"), F.count("*").alias("n"))
        overall = F.coalesce(learned.agg((F.sum("bought") / F.sum("n")).alias("share")).scalar(), F.lit(0.5))
        rates = learned.select("days", "recent", ((F.col("bought") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("rate"))  # at most two for each number of days
        later = F.col("days_0") > F.col("days_1") if k else F.lit(None).cast("boolean")
        scored = customers.where(F.col(f"days_{now}") > 0).select("customer_key", later.alias("bought"), *_habit(f"days_{now}", f"last_{now}", start(k)))
        chance = 1 - F.pow(1 - F.coalesce("rate", overall), season(k))
        return scored.join(F.broadcast(rates), ["days", "recent"], "left").select(start(k).alias("period_start"), "customer_key", chance.alias("buy_probability"), "bought")

    return period(-1).union(period(0))
