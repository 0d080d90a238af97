"""A hand-sized set of retail tables whose report results are known by hand.

All names, keys and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources import RetailTables, schemas

CATEGORIES = [(1, "Vehicles"), (2, "Extras"), (3, "Apparel")]
SUBCATEGORIES = [(10, "Road", 1), (20, "Bottles", 2), (30, "Caps", 3)]
TERRITORIES = [(1, "North", "Nordland", "Top"), (2, "South", "Sudland", "Bottom")]

# product_key, subcategory_key, name, price, cost
PRODUCTS = [
    (1, 10, "Racer", "100", "60"),
    (2, 20, "Flask", "10", "4"),
    (3, 20, "Sticker", "1.005", "0"),  # rounding half; zero cost divisor
    (4, 30, "Cap", "8", "5"),  # never sold
]

# customer_key, first_name, last_name, annual_income
CUSTOMERS = [
    (1, "ANA", "LEE", 90000),  # buys in all three years
    (2, "ANA", "LEE", 100000),  # namesake with one order
    (3, "BO", "KIM", 20000),
    (4, "CY", "ROE", 50000),  # inactive
    (5, "DI", None, None),  # inactive, no last name or income
]

# order_date, order_number, product_key, customer_key, territory_key, line item, quantity
SALES = [
    (date(2015, 11, 10), "A", 1, 1, 1, 1, 1),
    (date(2015, 11, 10), "A", 1, 1, 1, 1, 1),  # exact copy
    (date(2015, 12, 5), "B", 2, 2, 1, 1, 2),
    (date(2015, 12, 5), "B", 2, 2, 1, 2, 2),  # differs only in line item
    (date(2016, 1, 15), "C", 2, 1, 2, 1, 3),  # after the year end
    (date(2016, 3, 20), "D", 1, 3, 2, 1, 2),  # after an empty month
    (date(2016, 3, 20), "D", 1, 3, 1, 1, 2),  # differs only in territory
    (date(2017, 2, 1), "E", 3, 1, 1, 1, 1),
    (date(2017, 2, 2), "F", 99, 3, 2, 1, 5),  # unknown product
]


def product_rows(rows=PRODUCTS):
    return [
        (key, sub, f"SKU-{key}", name, name, f"{name} description", "Red", None, "U", Decimal(price), Decimal(cost))
        for key, sub, name, price, cost in rows
    ]


def customer_rows(rows=CUSTOMERS):
    return [
        (key, None, first, last, date(1980, 1, 1), "S", "F", None, income, 0, "Bachelors", "Clerical", "N")
        for key, first, last, income in rows
    ]


def shard_rows(rows):
    return [(d, d, number, product, customer, territory, item, qty) for d, number, product, customer, territory, item, qty in rows]


def shard(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(shard_rows(rows), schemas.SHARD)


def by_year(rows):
    years = sorted({r[0].year for r in rows if r[0] is not None})
    return [[r for r in rows if r[0] is not None and r[0].year == y] for y in years]


def tables(spark: SparkSession, sales=SALES, products=PRODUCTS, customers=CUSTOMERS, shards=None) -> RetailTables:
    """The fixture as RetailTables, with the sales split into yearly shards."""
    shard_frames = shards if shards is not None else [shard(spark, rows) for rows in by_year(sales)]
    return RetailTables(
        shard_frames,
        spark.createDataFrame(product_rows(products), schemas.PRODUCTS),
        spark.createDataFrame(customer_rows(customers), schemas.CUSTOMERS),
        spark.createDataFrame(SUBCATEGORIES, schemas.SUBCATEGORIES),
        spark.createDataFrame(CATEGORIES, schemas.CATEGORIES),
        spark.createDataFrame(TERRITORIES, schemas.TERRITORIES),
    )
