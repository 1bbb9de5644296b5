"""Generic cleansing steps: typing, parsing, filtering, imputing, deduplicating.

Each step takes and returns a DataFrame and names its columns by argument, so
the retail recipes in ``martkit.operators.retail`` are short compositions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import (
    first_by_order,
    int_part,
    is_blank,
    strict_timestamp,
    to_decimal,
    to_flag,
)
from martkit.schemas import MONEY


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Type text columns; malformed values become NULL.

    ``types`` maps a column to ``'int'`` (integer part of a decimal value),
    ``'flag'`` (1/0 from '1'/'true' and '0'/'false') or a ``DecimalType``.
    """
    def typed(c: str, t) -> Column:
        if t == "int":
            return int_part(c)
        if t == "flag":
            return to_flag(c)
        if isinstance(t, T.DecimalType):
            return to_decimal(c, t)
        return F.col(c).try_cast(t)
    return df.withColumns({c: typed(c, t) for c, t in types.items()})


def parse_event_time(df: DataFrame, column: str, date_column: str | None = "sale_date") -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text (NULL when invalid) and derive its date."""
    out = df.withColumn(column, strict_timestamp(column))
    if date_column:
        out = out.withColumn(date_column, F.to_date(F.col(column)))
    return out


def title_case(c: str | Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word."""
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.trim(c))


def normalize_text(df: DataFrame, trim: Sequence[str] = (), title: Sequence[str] = ()) -> DataFrame:
    """Trim surrounding spaces of ``trim`` columns; trim and title-case ``title`` columns."""
    changes = {c: F.trim(F.col(c)) for c in trim}
    changes.update({c: title_case(c) for c in title})
    return df.withColumns(changes) if changes else df


def missing_value(c: str | Column) -> Column:
    """NULL, blank after trimming, a floating NaN or the text 'NaN'."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c.cast("string"))
    return c.isNull() | (text == "") | (text == "NaN")


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose value in any of ``columns`` is missing (see ``missing_value``)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~missing_value(c)
    return df.where(cond)


def filter_range(df: DataFrame, column: str, minimum, inclusive: bool = True,
                 allow_null: bool = False) -> DataFrame:
    """Keep rows with ``column`` above (or at) ``minimum``; NULL only when allowed."""
    c = F.col(column)
    ok = (c >= minimum) if inclusive else (c > minimum)
    return df.where(c.isNull() | ok if allow_null else c.isNotNull() & ok)


def line_total(quantity: str | Column, price: str | Column, discount_pct: str | Column) -> Column:
    """round(quantity x price x (100 - discount) / 100, 2), half up, on exact decimals."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount_pct) if isinstance(discount_pct, str) else discount_pct
    exact = q.cast(T.DecimalType(10, 0)) * p * (F.lit(100) - d) / F.lit(100)
    return F.round(exact, 2).try_cast(MONEY)


def impute_line_total(df: DataFrame, total: str, quantity: str, price: str,
                      discount_pct: str) -> DataFrame:
    """Fill a missing total from its line; existing totals are never corrected."""
    return df.withColumn(total, F.coalesce(F.col(total), line_total(quantity, price, discount_pct)))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (ascending, NULLs last).

    Without an order every other column is used, so the survivor is still
    deterministic.
    """
    order = list(order_by) if order_by else [c for c in df.columns if c not in keys]
    return first_by_order(df, keys, order)


def conform_columns(df: DataFrame, mapping: Mapping[str, str | Column],
                    types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Project onto a shared schema: ``mapping`` is output name -> source column or value."""
    types = types or {}
    cols = []
    for name, src in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        if name in types:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def drop_orphans(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Keep rows whose ``column`` equals some ``parent_column`` exactly (a semi join).

    A semi join never multiplies rows, so repeated parent keys need no
    de-duplication (and no shuffle) first.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return df.join(keys, df[column] == keys["_parent_key"], "left_semi")


def flag_orphans(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is NULL or has no exactly equal parent."""
    keys = (parent.select(F.col(parent_column).alias("_parent_key"))
            .where(F.col("_parent_key").isNotNull()).distinct()
            .withColumn("_parent_hit", F.lit(True)))
    return (df.join(keys, df[column] == keys["_parent_key"], "left")
            .withColumn(flag, F.col("_parent_hit").isNull())
            .drop("_parent_key", "_parent_hit"))


def not_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (clean, rejected) by named rules; a rule is true when the row breaks it.

    Rejected rows keep their columns and gain ``reasons``, the names of every
    rule they break in rule order.  A rule that evaluates to NULL counts as not
    broken, so no row is lost between the two outputs by three-valued logic.
    """
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                        for name, cond in rules]))
    marked = df.withColumn("reasons", reasons)
    clean = marked.where(F.size("reasons") == 0).drop("reasons")
    rejected = marked.where(F.size("reasons") > 0)
    return clean, rejected
