"""Reusable DataFrame operators: consolidation, totals, ranking and trends."""

from spokewise.operators.consolidate import (
    LINE_COLUMNS,
    TERRITORY_LINE_COLUMNS,
    consolidate,
    copy_pieces,
    distinct_lines,
    repeat_rows,
    union_shards,
)
from spokewise.operators.rank import ranked, top_n
from spokewise.operators.summarize import (
    MEASURES,
    TOTAL_COLUMNS,
    customer_paired_totals,
    priced_totals,
    product_dimension,
    product_totals,
    summarize,
)
from spokewise.operators.trend import fill_months, previous, trailing

__all__ = [
    "LINE_COLUMNS",
    "MEASURES",
    "TERRITORY_LINE_COLUMNS",
    "TOTAL_COLUMNS",
    "consolidate",
    "copy_pieces",
    "customer_paired_totals",
    "distinct_lines",
    "repeat_rows",
    "fill_months",
    "previous",
    "priced_totals",
    "product_dimension",
    "product_totals",
    "ranked",
    "summarize",
    "top_n",
    "trailing",
    "union_shards",
]
