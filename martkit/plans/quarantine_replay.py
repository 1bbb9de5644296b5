"""Store lines kept with their verdict, so that rejected ones can be judged again.

A line that was rejected only because its store was unknown becomes valid when the store reaches
the directory.  Judging all raw lines again would find it; here only the quarantine is read again,
and of the valid lines only those that share an id with a recovered one.

Layout below a state folder:

* ``valid/change=<n>`` -- the line that stands for each transaction id, with its region; change 0
  holds all ids, later changes only those that a replay decided anew;
* ``held/change=<n>``  -- every other line with its reasons (none for a duplicate) and its copies;
* ``changes/``         -- one row per finished change, written last, so that a replay stopped
  anywhere leaves the state before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import first_by_order
from martkit.operators import retail
from martkit.operators.cleanse import flag_orphans
from martkit.sources.files import store_short_list

LINE_COLUMNS = (*retail.STORE_SALES_COLUMNS, "load_date")
CHANGE_SCHEMA = "number long, folder string"


def _first_valid(lines: DataFrame) -> DataFrame:
    return first_by_order(lines, ["transaction_id"], retail.STORE_SALES_ORDER, LINE_COLUMNS)


def _counted(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """``lines`` with their copies, less one copy of each valid line in ``taken``.

    Summing a copy of -1 needs no join, and equal lines are reduced before the shuffle.
    """
    less = taken.select(*LINE_COLUMNS, F.array().cast("array<string>").alias("reasons"), F.lit(-1).cast("long").alias("copies"))
    return (lines.select(*LINE_COLUMNS, "reasons", "copies").unionByName(less)
            .groupBy(*LINE_COLUMNS, "reasons").agg(F.sum("copies").alias("copies")).where("copies > 0"))


class ReviewedStoreLines:
    """The point-of-sale lines of one state folder, valid and held back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _changes(self) -> list[str]:
        """The folder of each finished change, in order (one small row per replay)."""
        rows = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.root}/changes").collect()
        return [r["folder"] for r in sorted(rows, key=lambda r: r["number"])]

    def _finish(self, number: int, folder: str) -> None:
        row = self.spark.createDataFrame([(number, folder)], CHANGE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/changes")

    def start(self, raw: DataFrame, store_directory: DataFrame) -> None:
        """Judge every raw line and store the outcome; only lines with a repeated id are grouped."""
        folder = f"{self.root}/{uuid.uuid4().hex}"
        repeated = store_short_list(retail.repeated_ids(raw, "transaction_id"), f"{folder}/repeated")
        single, several = (raw.limit(0), raw) if repeated is None else retail.split_repeated(raw, "transaction_id", repeated)
        alone, judged = [retail.judge_store_lines(lines, store_directory).withColumn("copies", F.lit(1).cast("long")) for lines in (single, several)]
        passed = F.size("reasons") == 0
        self._write_valid(alone.where(passed).select(*LINE_COLUMNS).unionByName(_first_valid(judged.where(passed))), store_directory, folder)
        taken = self.spark.read.parquet(f"{folder}/valid")
        if repeated is not None:
            taken = taken.join(repeated, "transaction_id", "left_semi")
        held = alone.where(~passed).select(*LINE_COLUMNS, "reasons", "copies").unionByName(_counted(judged, taken))
        held.write.parquet(f"{folder}/held")
        self._finish(0, folder)

    def _write_valid(self, valid: DataFrame, store_directory: DataFrame, folder: str) -> None:
        retail.attach_region(valid, retail.cleanse_store_master(store_directory)).write.parquet(f"{folder}/valid")

    def valid(self) -> DataFrame:
        """The line that stands for each transaction id, with its region."""
        first, *later = self._changes()
        lines = self.spark.read.parquet(f"{first}/valid")
        for folder in later:
            newer = self.spark.read.parquet(f"{folder}/valid").select(*lines.columns)
            lines = lines.join(newer.select("transaction_id"), "transaction_id", "left_anti").select(*lines.columns).unionByName(newer)
        return lines

    def held(self) -> DataFrame:
        return self.spark.read.parquet(f"{self._changes()[-1]}/held")

    def replay(self, store_directory: DataFrame) -> DataFrame:
        """Judge held lines again with the present directory; returns the fact rows that are new or changed.

        A recovered line competes for its id with the valid one, and the loser is held as a duplicate.
        Lines that still fail stay with the reasons that remain.  Stores known before keep their region.
        """
        changes, folder, before = self._changes(), f"{self.root}/{uuid.uuid4().hex}", self.valid()
        again = flag_orphans(self.held(), "store_id", store_directory, "store_id", "_orphan")
        was_orphan = F.array_contains("reasons", "orphan_store")
        again = again.withColumn("recovered", was_orphan & ~F.col("_orphan")).withColumn(
            "reasons", F.when(F.col("recovered"), F.array_remove("reasons", "orphan_store")).otherwise(F.col("reasons")))
        again.drop("_orphan").write.parquet(f"{folder}/judged")
        again = self.spark.read.parquet(f"{folder}/judged")
        passed = F.size("reasons") == 0
        ids = again.where(F.col("recovered") & passed).select("transaction_id").distinct()
        rivals = before.join(ids, "transaction_id", "left_semi").select(*LINE_COLUMNS)
        pool = again.where(passed).join(ids, "transaction_id", "left_semi").select(*LINE_COLUMNS).unionByName(rivals)
        self._write_valid(_first_valid(pool), store_directory, folder)
        decided = self.spark.read.parquet(f"{folder}/valid")
        beaten = rivals.withColumns({"reasons": F.array().cast("array<string>"), "copies": F.lit(1).cast("long")})
        _counted(again.drop("recovered").unionByName(beaten), decided).write.parquet(f"{folder}/held")
        self._finish(len(changes), folder)
        old = before.join(decided.select("transaction_id"), "transaction_id", "left_semi")
        return store_fact(decided).subtract(store_fact(old))

    def quarantine(self) -> DataFrame:
        """One row per line that is not in the fact, with its reasons."""
        reasons = F.when(F.size("reasons") == 0, F.array(F.lit("duplicate"))).otherwise(F.col("reasons"))
        held = self.held().select("transaction_id", "load_date", reasons.alias("reasons"), "copies")
        regionless = self.valid().where(retail.missing_region()).select(
            "transaction_id", "load_date", F.array(F.lit("missing_region")).alias("reasons"), F.lit(1).cast("long").alias("copies"))
        return retail.one_row_per_copy(held.unionByName(regionless).select(
            F.lit("store_pos_lines").alias("dataset"), F.col("transaction_id").alias("record_id"), "load_date", "reasons", "copies"))


def store_fact(valid: DataFrame) -> DataFrame:
    """The sales-fact rows of valid lines; those without a region have none."""
    return valid.where(~retail.missing_region()).withColumn("sale_id", F.col("transaction_id")).select(*retail.FACT_COLUMNS)
