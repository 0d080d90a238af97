"""Small building blocks shared by the report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import exact_percent, full_name, round_half_away, to_double
from spokewise.operators import previous, summarize
from spokewise.plans.datasets import all_rows, dated, sales_lines, territory_sales_lines, with_regions
from spokewise.sources.tables import RetailTables

ATTRIBUTIONS = ("line", "customer")


def rounded(name: str, places: int, alias: str | None = None) -> Column:
    """Decimal column ``name`` rounded half away from zero, as a double."""
    return to_double(round_half_away(name, places)).alias(alias or name)


def desc_rounded(name: str, places: int) -> Column:
    """Order by a measure as rounded, largest first, NULL last."""
    return round_half_away(name, places).desc_nulls_last()


def period_totals(
    tables: RetailTables,
    periods: Sequence[str],
    attributes: Sequence[str] = (),
    attribution: str = "line",
) -> DataFrame:
    """Measure totals per calendar period of the order date and product attributes.

    ``attribution="customer"`` reproduces the as-written analysis, in which
    each line carries the lifetime measures of its customer.
    """
    lines = dated(sales_lines(tables), *periods)
    return summarize(tables, lines, periods, attributes, attribution)


def region_totals(
    tables: RetailTables,
    periods: Sequence[str],
    attribution: str = "line",
) -> DataFrame:
    """Measure totals per region (and periods).

    By line, each distinct line of the six-column grain counts once in its own
    territory. As written, the regional rows are the fully deduplicated shard
    rows, each paired by customer with every priced line of that customer.
    """
    keys = [*periods, "region"]
    if attribution == "line":
        lines = dated(with_regions(tables, territory_sales_lines(tables)), *periods)
        return summarize(tables, lines, keys, (), "line")
    left = dated(with_regions(tables, all_rows(tables).select("customer_key", "territory_key", "order_date")), *periods)
    return summarize(tables, sales_lines(tables), keys, (), "customer", left_rows=left)


def customer_names(tables: RetailTables) -> DataFrame:
    """``customer_key`` and ``full_name`` of every customer."""
    return tables.customers.select("customer_key", full_name().alias("full_name"))


def asc_first(name: str) -> Column:
    """Ascending with NULL first."""
    return F.col(name).asc_nulls_first()


def growth_over_prior_year(measure: str, within: Sequence[str]) -> Column:
    """100 × (this year − the calendar year before) ÷ the year before, per ``within`` group.

    Rows are one per group and ``year``. The growth is NULL when the group has
    no row for the year before, when its figure there is 0, and for a NULL
    year. It is computed from the unrounded sums and rounded to 2 places.
    """
    order = [asc_first("year")]
    follows = previous(F.col("year"), order, within=within) == F.col("year") - 1
    before = F.when(follows, previous(F.col(measure), order, within=within))
    return to_double(exact_percent(F.col(measure) - before, before, 2)).alias(f"{measure}_growth_pct")
