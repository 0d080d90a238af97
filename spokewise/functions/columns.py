"""Column expressions shared by the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First and last name joined by one blank, exactly as stored.

    ``concat`` returns NULL when either part is NULL, so a customer without a
    first or last name has no full name (unlike ``concat_ws``, which would skip
    the missing part).
    """
    return F.concat(as_column(first), F.lit(" "), as_column(last))


def year(date: Column | str = "order_date") -> Column:
    """Calendar year of the order date, not of the shard that holds the row."""
    return F.year(as_column(date))


def quarter(date: Column | str = "order_date") -> Column:
    return F.quarter(as_column(date))


def month(date: Column | str = "order_date") -> Column:
    return F.month(as_column(date))


PERIODS = {"year": year, "quarter": quarter, "month": month}


def period_columns(names: list[str] | tuple[str, ...], date: Column | str = "order_date") -> list[Column]:
    """``[year(date).alias("year"), ...]`` for the named calendar periods."""
    return [PERIODS[name](date).alias(name) for name in names]


def line_revenue(price: Column | str = "product_price", quantity: Column | str = "order_quantity") -> Column:
    """Revenue of a line: current list price times units."""
    return as_column(price) * as_column(quantity)


def line_cost(cost: Column | str = "product_cost", quantity: Column | str = "order_quantity") -> Column:
    return as_column(cost) * as_column(quantity)


def line_profit(
    price: Column | str = "product_price",
    cost: Column | str = "product_cost",
    quantity: Column | str = "order_quantity",
) -> Column:
    """Profit of a line, kept to four places."""
    return F.round((as_column(price) - as_column(cost)) * as_column(quantity), 4)
