"""Approximate distinct counts for runs where exact distinct counts cost too much.

``approx_count_distinct`` is a HyperLogLog++ sketch: each task folds its rows
into a fixed-size sketch per group and only sketches cross the shuffle, so a
group holding a large share of all rows never gathers in one task.  At the
default relative standard deviation of 1% an estimate beyond 5% is a
five-sigma event; small counts are handled by the sketch's linear counting
and come out nearly exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_RSD = 0.01


def approx_unique_customers(df: DataFrame, by: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``customer_id`` per value of ``by``."""
    return df.groupBy(by).agg(
        F.approx_count_distinct("customer_id", rsd).cast(T.LongType())
        .alias("approx_unique_customers"))
