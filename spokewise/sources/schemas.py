"""Declared layouts of the retail tables.

Each table is read with its own stored schema and then checked against these
declarations: a missing column or a type that cannot be widened safely is an
error, a narrower compatible type is cast up, and extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY_TYPE = DecimalType(14, 4)

# One row per order line; the three yearly shards share this layout.
SHARD = _schema(
    ("order_date", DateType()),
    ("stock_date", DateType()),
    ("order_number", StringType()),
    ("product_key", LongType()),
    ("customer_key", LongType()),
    ("territory_key", IntegerType()),
    ("order_line_item", IntegerType()),
    ("order_quantity", IntegerType()),
)

CUSTOMERS = _schema(
    ("customer_key", LongType()),
    ("prefix", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("birth_date", DateType()),
    ("marital_status", StringType()),
    ("gender", StringType()),
    ("email_address", StringType()),
    ("annual_income", LongType()),
    ("total_children", IntegerType()),
    ("education_level", StringType()),
    ("occupation", StringType()),
    ("home_owner", StringType()),
)

PRODUCTS = _schema(
    ("product_key", LongType()),
    ("subcategory_key", IntegerType()),
    ("product_sku", StringType()),
    ("product_name", StringType()),
    ("model_name", StringType()),
    ("product_description", StringType()),
    ("product_color", StringType()),
    ("product_size", StringType()),
    ("product_style", StringType()),
    ("product_price", MONEY_TYPE),
    ("product_cost", MONEY_TYPE),
)

SUBCATEGORIES = _schema(
    ("subcategory_key", IntegerType()),
    ("subcategory_name", StringType()),
    ("category_key", IntegerType()),
)

CATEGORIES = _schema(
    ("category_key", IntegerType()),
    ("category_name", StringType()),
)

TERRITORIES = _schema(
    ("sales_territory_key", IntegerType()),
    ("region", StringType()),
    ("country", StringType()),
    ("continent", StringType()),
)

DECLARED = {
    "shard": SHARD,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "subcategories": SUBCATEGORIES,
    "categories": CATEGORIES,
    "territories": TERRITORIES,
}
