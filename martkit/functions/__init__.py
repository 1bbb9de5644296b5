"""Column expressions shared by the operators (all JVM-side built-ins)."""

from martkit.functions.columns import (
    first_by_order,
    half_even_rate_pct,
    int_part,
    is_blank,
    money_to_double,
    ratio,
    rounded_cents_quotient,
    strict_timestamp,
    to_decimal,
    to_flag,
)

__all__ = [
    "first_by_order",
    "half_even_rate_pct",
    "int_part",
    "is_blank",
    "money_to_double",
    "ratio",
    "rounded_cents_quotient",
    "strict_timestamp",
    "to_decimal",
    "to_flag",
]
