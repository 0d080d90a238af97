"""Column expressions: names, calendar periods, line measures, exact rounding."""

from spokewise.functions.columns import (
    as_column,
    full_name,
    line_cost,
    line_profit,
    line_revenue,
    month,
    period_columns,
    quarter,
    year,
)
from spokewise.functions.numeric import (
    MONEY,
    exact_percent,
    exact_ratio,
    ratio_double,
    round_half_away,
    to_double,
)

__all__ = [
    "MONEY",
    "as_column",
    "exact_percent",
    "exact_ratio",
    "full_name",
    "line_cost",
    "line_profit",
    "line_revenue",
    "month",
    "period_columns",
    "quarter",
    "ratio_double",
    "round_half_away",
    "to_double",
    "year",
]
