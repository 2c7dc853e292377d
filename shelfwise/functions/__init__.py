"""Column expressions shared by the jobs."""

from shelfwise.functions.exprs import (
    band,
    cents,
    flag_number,
    markdown_total,
    money,
    money_mean,
    money_square_sum,
    money_stddev,
    money_sum_cents,
    pct,
    r2,
    r4,
    ratio,
    recode_flag,
    size_group,
    fuel_group,
    cpi_group,
    unemployment_group,
)

__all__ = [
    "band", "cents", "flag_number", "markdown_total", "money", "money_mean",
    "money_square_sum", "money_stddev", "money_sum_cents", "pct", "r2", "r4", "ratio",
    "recode_flag", "size_group", "fuel_group", "cpi_group", "unemployment_group",
]
