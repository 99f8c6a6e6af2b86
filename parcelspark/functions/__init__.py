"""Column expressions shared by the jobs; all are built-in Spark functions."""

from parcelspark.functions.columns import (
    all_present,
    parse_price,
    parse_sale_date,
    row_key,
    sale_month,
    sale_year,
    split_label,
    train_flag,
)

__all__ = [
    "all_present",
    "parse_price",
    "parse_sale_date",
    "row_key",
    "sale_month",
    "sale_year",
    "split_label",
    "train_flag",
]
