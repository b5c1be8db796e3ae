"""Column expressions shared by all operators."""

from retail_metrics.functions.dates import (
    date_key,
    elapsed_days,
    elapsed_days_floor,
    leading_date,
    month_of,
    months_between_dates,
)
from retail_metrics.functions.money import (
    discount_amount,
    gross_amount,
    net_amount,
    ratio,
    sum0,
)
from retail_metrics.functions.text import capitalize, capitalize_strip, strip_ws, upper_strip

__all__ = [
    "capitalize",
    "capitalize_strip",
    "date_key",
    "discount_amount",
    "elapsed_days",
    "elapsed_days_floor",
    "gross_amount",
    "leading_date",
    "month_of",
    "months_between_dates",
    "net_amount",
    "ratio",
    "strip_ws",
    "sum0",
    "upper_strip",
]
