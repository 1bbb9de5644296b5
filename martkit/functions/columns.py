"""Typed parsing, exact rounding and ordering helpers.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.  The helpers are
written to give the same answer whether or not the session runs in ANSI mode:
malformed input becomes NULL through the ``try_*`` family instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.schemas import MONEY

#: Only this layout counts as a valid event time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, or empty once spaces are trimmed."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def to_decimal(c: str | Column, dtype: T.DecimalType = MONEY) -> Column:
    """Decimal value of number text; blank, 'NaN' or non-numeric text is NULL."""
    return F.trim(_col(c).cast("string")).try_cast(dtype)


def int_part(c: str | Column) -> Column:
    """Integer part (toward zero) of number text such as ' 3 ', '2.0' or '-4'."""
    return to_decimal(c, T.DecimalType(38, 10)).try_cast(T.IntegerType())


def integer_text(c: str | Column) -> Column:
    """Integer only when the text is an integer literal; '2.5' or 'two' is NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(T.IntegerType()))


def to_flag(c: str | Column) -> Column:
    """1 for '1' or 'true', 0 for '0' or 'false', otherwise NULL."""
    text = F.lower(F.trim(_col(c).cast("string")))
    return (F.when(text.isin("1", "true"), F.lit(1))
            .when(text.isin("0", "false"), F.lit(0))
            .otherwise(F.lit(None).cast(T.IntegerType())))


def strict_timestamp(c: str | Column) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` text with a real calendar date, else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(EVENT_TIME_FORMAT))


def money_to_double(c: str | Column) -> Column:
    """Report an exact decimal amount as a double (the last step of a query)."""
    return _col(c).cast(T.DoubleType())


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, 0 when the division is undefined."""
    num = _col(numerator).cast(T.DoubleType())
    den = _col(denominator).cast(T.DoubleType())
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) of two non-negative integer columns, as a long.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division is exact;
    dividing longs with ``/`` would go through a double.
    """
    exact = (a - F.pmod(a, b)).cast(T.DecimalType(20, 0)) / b.cast(T.DecimalType(20, 0))
    return exact.cast(T.LongType())


def rounded_cents_quotient(amount: str | Column, count: str | Column) -> Column:
    """round(amount / count, 2), half up, computed exactly in integer cents.

    ``amount`` is a non-negative decimal with two places and ``count`` a
    positive integer.  Decimal division would round once at its own scale and
    again at two places; integer arithmetic rounds exactly once.
    """
    cents = (_col(amount) * F.lit(100)).cast(T.LongType())
    n = _col(count).cast(T.LongType())
    q = floor_div(cents * F.lit(2) + n, F.greatest(n * F.lit(2), F.lit(1)))
    return F.when(n > 0, (q.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(MONEY))


def half_even_rate_pct(failed: str | Column, checked: str | Column) -> Column:
    """100 x failed / checked rounded half to even at 4 places; 0.0 if nothing was checked.

    Computed on integers so the tie rule sees the exact quotient.
    """
    f = _col(failed).cast(T.LongType())
    c = _col(checked).cast(T.LongType())
    scaled = f * F.lit(1_000_000)
    q = floor_div(scaled, F.greatest(c, F.lit(1)))
    r = scaled - q * c
    bump = (F.when(r * 2 > c, F.lit(1))
            .when((r * 2 == c) & (q % 2 == 1), F.lit(1))
            .otherwise(F.lit(0)))
    exact = (q + bump).cast(T.DecimalType(38, 0)) / F.lit(10_000)
    return F.when(c > 0, exact.cast(T.DoubleType())).otherwise(F.lit(0.0))


def nulls_last_key(cols: Sequence[str | Column]) -> list[Column]:
    """Struct fields that sort like ``ORDER BY c1 ASC NULLS LAST, c2 ...``."""
    fields: list[Column] = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_v{i}"))
    return fields


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` ascending, NULLs last.

    Planned as an aggregate of ``min(struct(order..., other columns...))``, so each
    map task reduces its rows to one per key before the shuffle.  A key that
    holds a large share of all rows therefore never lands whole in one task,
    which a window with ``row_number`` would do.  Rows that tie on every
    ordering column are identical in the output, so the pick is deterministic.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    ordered = {c: f"_best._v{i}" for i, c in enumerate(order)}
    others = [c for c in columns if c not in keys and c not in ordered]
    best = F.min(F.struct(*nulls_last_key(order), *others))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*[F.col(c if c in keys else ordered.get(c, f"_best.{c}")).alias(c) for c in columns])
