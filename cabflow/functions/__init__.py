"""Column expressions shared by the operators: exact money and zone-free time handling."""

from cabflow.functions.money import cents_sum, cents_to_amount, mean_from_cents, to_cents
from cabflow.functions.times import parse_time_text, utc_date, utc_hour, utc_month_text

__all__ = [
    "cents_sum",
    "cents_to_amount",
    "mean_from_cents",
    "to_cents",
    "parse_time_text",
    "utc_date",
    "utc_hour",
    "utc_month_text",
]
