"""Revenue, cost and profit totals with the aggregation pushed below the joins.

Price and cost live on the product, so a line's measures are the product's
price or cost times the line's units. Lines are therefore first summed per
(report keys, product) as plain integers, and only those totals meet the
product dimension: the decimal arithmetic runs once per group and product
rather than once per line, and the product join sees a few rows per product.

Two ways to attribute measures to the line-side keys (year, month, region):

``line``
    each priced line counts once, in its own period and region.
``customer``
    the as-written form of the original analysis: every left row is paired
    with every priced line of the same customer, so each row carries that
    customer's lifetime measures. The pairs are never formed. With
    ``n(c, g)`` the number of left rows of customer ``c`` in group ``g`` and
    ``S(c, h)`` the customer's measure total in product group ``h``, the
    paired total is ``sum_c n(c, g) * S(c, h)`` and the paired line count is
    ``sum_c n(c, g) * k(c, h)`` (eager aggregation, Yan and Larson, VLDB 1995).
    A customer with a third of all lines still becomes at most one row per
    product before the join on customer key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.tables import RetailTables

MEASURES = ("revenue", "cost", "profit")

# Per product group: summed units, measures, and the number of lines whose
# measure is known (the divisor of a mean).
TOTAL_COLUMNS = (
    "units",
    "revenue",
    "cost",
    "profit",
    "revenue_lines",
    "cost_lines",
    "profit_lines",
)

_HIERARCHY = {"subcategory_name": "subcategories", "category_name": "categories", "category_key": "subcategories"}


def product_dimension(tables: RetailTables, attributes: Sequence[str] = ()) -> DataFrame:
    """``product_key``, price, cost and ``attributes``, broadcast if products fit.

    Subcategory and category names come through inner joins, so a product whose
    subcategory (or that subcategory's category) is unknown drops out. The
    hierarchy joins run on the small dimensions before they meet any sales.
    """
    attributes = list(dict.fromkeys(attributes))
    wants_category = "category_name" in attributes
    wants_subcategory = wants_category or "subcategory_name" in attributes or "category_key" in attributes
    own = [
        a
        for a in attributes
        if a in tables.products.columns and a not in ("product_key", "product_price", "product_cost")
    ]
    dim = tables.products.select(
        "product_key", "subcategory_key", "product_price", "product_cost", *[a for a in own if a != "subcategory_key"]
    )
    if wants_subcategory:
        subcategories = tables.subcategories.select("subcategory_key", "subcategory_name", "category_key")
        categories = tables.categories.select("category_key", "category_name") if wants_category else None
        dim = dim.join(tables.small("subcategories", subcategories), "subcategory_key")
        if categories is not None:
            dim = dim.join(tables.small("categories", categories), "category_key")
    return tables.small("products", dim.select("product_key", "product_price", "product_cost", *attributes))


def product_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines summed per ``keys`` and product: all rows, units, and lines with a quantity."""
    return lines.groupBy(*keys, "product_key").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("order_quantity").alias("units"),
        F.count("order_quantity").alias("quantity_lines"),
    )


def priced_totals(
    tables: RetailTables,
    lines: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Each priced line counted once, summed per ``keys`` and product ``attributes``.

    ``lines`` holds ``product_key``, ``order_quantity`` and the ``keys``
    columns. Lines whose product is unknown drop, as in an inner join.
    Output: ``keys``, ``attributes`` and ``TOTAL_COLUMNS``; a sum is NULL when
    every value in it is NULL.
    """
    keys, attributes = list(keys), list(attributes)
    price, cost = F.col("product_price"), F.col("product_cost")
    units, counted = F.col("units"), F.col("quantity_lines")
    priced = product_totals(lines, keys).join(product_dimension(tables, attributes), "product_key")
    return priced.groupBy(*keys, *attributes).agg(
        F.sum(units).alias("units"),
        F.sum(price * units).alias("revenue"),
        F.sum(cost * units).alias("cost"),
        F.sum((price - cost) * units).alias("profit"),
        F.sum(F.when(price.isNotNull(), counted).otherwise(0)).alias("revenue_lines"),
        F.sum(F.when(cost.isNotNull(), counted).otherwise(0)).alias("cost_lines"),
        F.sum(F.when(price.isNotNull() & cost.isNotNull(), counted).otherwise(0)).alias("profit_lines"),
    )


def _known_totals(
    tables: RetailTables, totals: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """:data:`TOTAL_COLUMNS` per ``keys`` and product ``attributes`` from product ``totals``.

    Products are attached with a left join, and a product that is unknown adds
    nothing but still leaves its keys a row with ``_priced`` = 0. An inner join
    would make Catalyst infer a non-NULL product filter and push it into this
    branch's scan alone, and the two sides of the customer pairing would then
    read and deduplicate the sales lines twice instead of sharing one exchange.
    """
    price, cost = F.col("product_price"), F.col("product_cost")
    known = F.col("_known").isNotNull()
    units, counted = F.col("units"), F.col("quantity_lines")
    dim = product_dimension(tables, attributes).withColumn("_known", F.lit(1))
    priced = totals.join(dim, "product_key", "left")
    return priced.groupBy(*keys, *attributes).agg(
        F.sum(F.when(known, units)).alias("units"),
        F.sum(price * units).alias("revenue"),
        F.sum(cost * units).alias("cost"),
        F.sum((price - cost) * units).alias("profit"),
        F.sum(F.when(price.isNotNull(), counted).otherwise(0)).alias("revenue_lines"),
        F.sum(F.when(cost.isNotNull(), counted).otherwise(0)).alias("cost_lines"),
        F.sum(F.when(price.isNotNull() & cost.isNotNull(), counted).otherwise(0)).alias("profit_lines"),
        F.count("_known").alias("_priced"),
    )


def customer_paired_totals(
    tables: RetailTables,
    left_rows: DataFrame,
    keys: Sequence[str],
    lines: DataFrame,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """As-written totals: every left row paired with every priced line of its customer.

    ``left_rows`` holds ``customer_key`` and the ``keys`` columns; ``lines``
    are the sales lines that get priced. NULL customer keys never pair, and a
    group is kept only if at least one of its pairs has a priced line. The
    result has the columns of :func:`priced_totals`, each weighted by the
    number of pairs.

    With ``attributes`` the customers' units per product are paired first and
    priced afterwards. Pricing them first would shuffle names and decimals of
    nearly every line once more, as customers seldom buy a product twice.
    """
    keys, attributes = list(keys), list(attributes)
    has_customer = F.col("customer_key").isNotNull()
    rows_per_customer = (
        left_rows.where(has_customer).groupBy("customer_key", *keys).agg(F.count(F.lit(1)).alias("pairs"))
    )
    bought = product_totals(lines.where(has_customer), ["customer_key"])
    pairs = F.col("pairs")
    if attributes:
        paired = (
            rows_per_customer.join(bought, "customer_key")
            .groupBy(*keys, "product_key")
            .agg(
                F.sum(pairs.cast("decimal(20,0)") * F.col("units")).alias("units"),  # can exceed a long
                F.sum(pairs * F.col("quantity_lines")).alias("quantity_lines"),
            )
        )
        totals = _known_totals(tables, paired, keys, attributes).withColumn("units", F.col("units").cast("long"))
    else:
        totals = (
            rows_per_customer.join(_known_totals(tables, bought, ["customer_key"], []), "customer_key")
            .groupBy(*keys)
            .agg(
                *[F.sum(pairs * F.col(name)).alias(name) for name in TOTAL_COLUMNS],
                F.sum(pairs * F.col("_priced")).alias("_priced"),
            )
        )
    return totals.where(F.col("_priced") > 0).drop("_priced")


def summarize(
    tables: RetailTables,
    lines: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str] = (),
    attribution: str = "line",
    left_rows: DataFrame | None = None,
) -> DataFrame:
    """Measure totals per line-side ``keys`` and product ``attributes``.

    With ``attribution="line"`` the ``keys`` are read from ``lines``; with
    ``"customer"`` they are read from ``left_rows`` (``lines`` by default)
    and paired with the priced lines by customer.
    """
    if attribution == "line":
        return priced_totals(tables, lines, keys, attributes)
    if attribution == "customer":
        left = lines if left_rows is None else left_rows
        return customer_paired_totals(tables, left, keys, lines, attributes)
    raise ValueError(f"attribution must be 'line' or 'customer', not {attribution!r}")
