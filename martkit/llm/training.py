"""Choice of the labelled rows on which the quality models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_held_out_fold(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as (doc_id, text, label), spread evenly by a hash.

    Held-out documents and rows without a label are left out.  The ids chosen are few
    by ``rows``, which is why they may be sent to every task.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
