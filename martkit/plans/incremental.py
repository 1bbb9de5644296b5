"""Incremental maintenance of the sales fact: per-load upserts keyed by (sale_id, channel).

Layout below a state folder:

* ``increments/delivery=<id>`` -- the cleansed, conformed rows of some loads (one per key within
  each load) as one delivery brought them;
* ``commits/``    -- which delivery of each load counts: the one committed last;
* ``base/snapshot=<id>/sale_date=<d>`` -- the fact as folded by ``compact``;
* ``snapshots/``  -- one row per compaction: the deliveries folded in, and the folder in which
  each sale date stands;
* ``keys/``       -- short lists of keys that come more than once, made while loads are
  applied and merged, and the order records of each delivery;
* ``mart/sale_date=<d>`` -- the daily mart maintained from the fact.

For every key the fact holds the row of the latest load that has one.  This equals applying the
loads one by one as upserts, in whatever order they arrive.  A load delivered again, corrected,
gets a new delivery: the rows of the old one no longer count, and rows that it had replaced stand
again.  Files are only ever added, and each step ends with one small file that makes it count, so
a run stopped anywhere leaves the state it started from, and the next run repeats the step.

Most sales come in one load only, so merging does not move whole rows between tasks: keys and load
dates are grouped first, and the few keys that come more than once are stored and joined.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators import marts, retail
from martkit.plans.daily_mart import DAILY_MART_SCHEMA, read_daily_mart, replace_mart_dates
from martkit.schemas import MONEY
from martkit.session import few_listing_tasks
from martkit.sources.files import store_short_list
from martkit.sources.order_api import flatten_order_pages
from martkit.sources.tables import RetailSources

KEY = ("sale_id", "channel")
INCREMENT_COLUMNS = retail.FACT_COLUMNS + ("load_date",)
COMMIT_SCHEMA = "load_date date, delivery string, number long, committed_at timestamp"
SNAPSHOT_SCHEMA = ("number long, loads array<struct<load_date:date,delivery:string>>, "
                   "dates array<struct<sale_date:date,snapshot:string>>")


def load_increment(sources: RetailSources, records: DataFrame | None = None, lines: DataFrame | None = None,
                   orders: DataFrame | None = None) -> DataFrame:
    """Cleansed, conformed rows of every load in ``sources``, one per key within each load.

    Row rules, orphan lookups (against the whole master tables) and the
    region rule are those of the full build; only the survivor choice is made
    per load.  ``records`` may hold the order records of the pages, and ``lines`` and ``orders`` may list the ids that come more than once,
    so that all other sales stay in their tasks.
    """
    api = flatten_order_pages(sources.order_api_pages) if records is None else records
    store = retail.cleanse_store_sales(sources.store_pos_lines, sources.store_directory,
                                       per_load=True, repeated=lines)
    online = retail.cleanse_online_sales(sources.web_orders, api, sources.product_master,
                                         per_load=True, repeated=orders)
    masters = retail.cleanse_store_master(sources.store_directory)
    return retail.build_sales_unified(store, online, masters, extra=("load_date",))


def repeated_keys(rows: DataFrame) -> DataFrame:
    """The keys that several of ``rows`` share, each with its latest load as ``latest``."""
    return (rows.groupBy(*KEY).agg(F.max("load_date").alias("latest"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").select(*KEY, "latest"))


def latest_of(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """For every (sale_id, channel), the row from its latest load, given the ``repeated_keys``."""
    joined = rows.join(repeated, list(KEY), "left")
    return joined.where(F.col("latest").isNull() | (F.col("load_date") == F.col("latest"))).select(*INCREMENT_COLUMNS)


class Snapshot(NamedTuple):
    """What a compaction covers: the delivery of each load, and the folder of each sale date."""

    loads: dict[dt.date, str]
    dates: dict[dt.date | None, str]


class Merge(NamedTuple):
    """Rows among which the fact is found: those of the snapshot that still count, and others.

    ``withdrawn`` are snapshot rows whose delivery was replaced.
    """

    base: DataFrame
    new: DataFrame
    withdrawn: DataFrame
    repeated: DataFrame


class IncrementalFact:
    """The sales fact maintained by per-load upserts below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.increments_path = f"{self.root}/increments"
        self.commits_path = f"{self.root}/commits"
        self.base_path = f"{self.root}/base"
        self.snapshots_path = f"{self.root}/snapshots"
        self.keys_path = f"{self.root}/keys"
        self.mart_path = f"{self.root}/mart"
        self._merged: tuple[Snapshot, dict[dt.date, str], Merge] | None = None

    # ---------------------------------------------------------------- state
    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _read(self, path: str, schema: str | T.StructType) -> DataFrame:
        with few_listing_tasks(self.spark):
            return self.spark.read.schema(schema).parquet(path) if self._exists(path) else self.spark.createDataFrame([], schema)

    def _stored(self, keys: DataFrame) -> DataFrame:
        """``keys`` (or the order records of a load) as a stored table, whose size Spark knows when it plans a join with them."""
        path = f"{self.keys_path}/{uuid.uuid4().hex}"
        keys.write.parquet(path)
        return self.spark.read.schema(keys.schema).parquet(path)

    def commits(self) -> DataFrame:
        """Every delivery ever committed, replaced ones included."""
        return self._read(self.commits_path, COMMIT_SCHEMA)

    def deliveries(self) -> dict[dt.date, str]:
        """The delivery that counts for each committed load (one small row per load)."""
        rows = self.commits().groupBy("load_date").agg(F.max_by("delivery", "number").alias("delivery")).collect()
        return {r["load_date"]: r["delivery"] for r in rows}

    def committed_loads(self) -> list[dt.date]:
        return sorted(self.deliveries())

    def snapshot(self) -> Snapshot:
        """The last compaction; it covers nothing where there is none."""
        last = self._read(self.snapshots_path, SNAPSHOT_SCHEMA).orderBy(F.desc("number")).limit(1).collect()
        return Snapshot({r["load_date"]: r["delivery"] for r in last[0]["loads"]},
                        {r["sale_date"]: r["snapshot"] for r in last[0]["dates"]}) if last else Snapshot({}, {})

    def _rows_of(self, deliveries: dict[dt.date, str]) -> DataFrame:
        """The increments of the given deliveries; the list is bounded by the number of loads."""
        chosen = self.spark.createDataFrame(list(deliveries.items()), "load_date date, delivery string")
        rows = self._read(self.increments_path, _fact_schema("load_date date, delivery string"))
        return rows.join(F.broadcast(chosen), ["load_date", "delivery"], "left_semi").select(*INCREMENT_COLUMNS)

    def _base(self, snapshot: Snapshot) -> DataFrame:
        """The snapshot's rows; the list of its folders is bounded by the calendar."""
        chosen = self.spark.createDataFrame(list(snapshot.dates.items()), "_date date, _snapshot string")
        rows = self._read(self.base_path, _fact_schema("load_date date, snapshot string"))
        return rows.join(F.broadcast(chosen), (F.col("snapshot") == F.col("_snapshot")) & F.col("sale_date").eqNullSafe(F.col("_date")),
                         "left_semi").select(*INCREMENT_COLUMNS)

    def _merge(self, deliveries: dict[dt.date, str], snapshot: Snapshot) -> Merge:
        """What the snapshot and the deliveries outside it hold together; the last answer is kept."""
        if self._merged is None or self._merged[:2] != (snapshot, deliveries):
            fresh = {load: d for load, d in deliveries.items() if snapshot.loads.get(load) != d}
            replaced = [load for load, d in snapshot.loads.items() if deliveries.get(load) != d]
            base, new = self._base(snapshot), self._rows_of(fresh)
            withdrawn = base.where(F.col("load_date").isin(replaced))
            if replaced:  # keys whose row was withdrawn fall back to their latest other load
                base = base.where(~F.col("load_date").isin(replaced))
                folded = self._rows_of({load: d for load, d in deliveries.items() if load not in fresh})
                behind = self._stored(folded.select(*KEY).join(withdrawn.select(*KEY), list(KEY), "left_semi").distinct())
                new = new.unionByName(folded.join(behind, list(KEY), "left_semi").select(*INCREMENT_COLUMNS))
            repeated = self._stored(repeated_keys(base.unionByName(new)))
            self._merged = snapshot, dict(deliveries), Merge(base, new, withdrawn, repeated)
        return self._merged[2]

    def fact(self, deliveries: dict[dt.date, str] | None = None) -> DataFrame:
        """The fact after the given deliveries (default: those committed).

        Loads outside the snapshot are merged into it, whatever their date.
        """
        deliveries, snapshot = self.deliveries() if deliveries is None else deliveries, self.snapshot()
        if deliveries == snapshot.loads:
            return self._base(snapshot)
        merge = self._merge(deliveries, snapshot)
        return latest_of(merge.base.unionByName(merge.new), merge.repeated)

    def compact(self) -> dt.date | None:
        """Fold every committed load into the snapshot; returns the last load folded.

        Only sale dates that a new or replaced load touches are read and written again.  Folders that no snapshot uses any
        more are left to the retention policy of the store.
        """
        deliveries, snapshot = self.deliveries(), self.snapshot()
        if deliveries != snapshot.loads:
            name, fact, dates = uuid.uuid4().hex, self.fact(deliveries), dict(snapshot.dates)
            if snapshot.loads:
                merge = self._merge(deliveries, snapshot)
                beaten = merge.base.join(merge.repeated, list(KEY), "left_semi")
                touched = reduce(DataFrame.unionByName, [rows.select("sale_date") for rows in (merge.new, merge.withdrawn, beaten)])
                rewritten = {r["sale_date"] for r in touched.distinct().collect()}  # bounded by the calendar
                fact = fact.where(_on_dates(rewritten))
                dates = {date: folder for date, folder in dates.items() if date not in rewritten}
            folder = f"{self.base_path}/snapshot={name}"
            fact.hint("rebalance", "sale_date").write.partitionBy("sale_date").parquet(folder)
            written = self.spark.read.schema(_fact_schema("load_date date")).parquet(folder).select("sale_date").distinct().collect()
            dates |= {r["sale_date"]: name for r in written}
            number = self._read(self.snapshots_path, SNAPSHOT_SCHEMA).count()
            row = self.spark.createDataFrame([(number, list(deliveries.items()), list(dates.items()))], SNAPSHOT_SCHEMA)
            row.coalesce(1).write.mode("append").parquet(self.snapshots_path)
        return max(deliveries, default=None)

    # ---------------------------------------------------------------- applying loads
    def stage(self, rows: DataFrame) -> str:
        """Write the rows of some loads as a new delivery, which counts once it is committed."""
        delivery = uuid.uuid4().hex
        rows.write.parquet(f"{self.increments_path}/delivery={delivery}")
        return delivery

    def _commit(self, loads: Sequence[dt.date], delivery: str) -> None:
        """Append one small file recording the loads of a delivery."""
        number = self.commits().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marks = self.spark.createDataFrame([(d, delivery, number, now) for d in loads], COMMIT_SCHEMA)
        marks.coalesce(1).write.mode("append").parquet(self.commits_path)

    def apply(self, sources: RetailSources, loads: Sequence[dt.date],
              refresh_mart: bool = False) -> None:
        """Upsert ``loads`` (one batch): write their increments, refresh the mart, commit.

        A load committed before is replaced: nothing that only its earlier delivery brought
        stays, and a load of which no row is left is emptied.
        """
        loads = sorted(loads)
        if not loads:
            return
        batch = sources.only_loads(loads)
        records = self._stored(flatten_order_pages(batch.order_api_pages))  # parsed once, read several times
        ids = {"transaction_id": batch.store_pos_lines, "order_id": retail.order_ids(batch.web_orders, records)}
        repeated = [store_short_list(retail.repeated_ids(rows, key), f"{self.keys_path}/{uuid.uuid4().hex}") for key, rows in ids.items()]
        delivery = self.stage(load_increment(batch, records, *repeated))
        if refresh_mart:
            before = self.deliveries()
            self._refresh_mart(sources, before, before | dict.fromkeys(loads, delivery))
        self._commit(loads, delivery)

    def apply_pending(self, sources: RetailSources, loads_per_batch: int = 31,
                      max_batches: int | None = None, refresh_mart: bool = False,
                      compact_every: int | None = None) -> list[dt.date]:
        """Apply, in ascending order, every load of ``sources`` not yet committed.

        ``max_batches`` bounds the work of one invocation (the rest stays
        pending for the next); ``compact_every`` folds the committed loads into
        a snapshot after that many batches.  Returns the loads applied.
        """
        done = set(self.committed_loads())
        pending = [d for d in all_loads(sources) if d not in done]
        applied: list[dt.date] = []
        for n, i in enumerate(range(0, len(pending), loads_per_batch), start=1):
            if max_batches is not None and n > max_batches:
                break
            batch = pending[i:i + loads_per_batch]
            self.apply(sources, batch, refresh_mart=refresh_mart)
            applied.extend(batch)
            if compact_every and n % compact_every == 0:
                self.compact()
        return applied

    # ---------------------------------------------------------------- the daily mart
    def _refresh_mart(self, sources: RetailSources, before: dict[dt.date, str], after: dict[dt.date, str]) -> None:
        """Recompute the mart rows of every sale date that differs between two states.

        These are the dates of the new rows, of the rows they replace, of the rows that a
        replaced delivery had brought, and of those that stand again in their place.
        """
        new = self._rows_of({load: d for load, d in after.items() if before.get(load) != d})
        old = self._rows_of({load: d for load, d in before.items() if after.get(load) != d})
        fact, merge = self.fact(after), self._merge(after, self.snapshot())
        shared = self._stored(new.select(*KEY).join(merge.repeated, list(KEY), "left_semi").distinct())
        places = [new.select("sale_date"), merge.base.unionByName(merge.new).join(shared, list(KEY), "left_semi").select("sale_date")]
        if any(load in before for load in after if after[load] != before.get(load)):
            places += [old.select("sale_date"), fact.join(old.select(*KEY), list(KEY), "left_semi").select("sale_date")]
        touched = {r["sale_date"] for r in reduce(DataFrame.unionByName, places).distinct().collect()}  # bounded by the calendar
        scope = fact.where(_on_dates(touched))
        catalog = retail.cleanse_product_catalog(sources.product_master)
        mart = marts.sales_performance_daily(retail.enrich_products(scope.select(*retail.FACT_COLUMNS), catalog))
        replace_mart_dates(mart, self.mart_path, touched)

    def mart(self) -> DataFrame:
        return read_daily_mart(self.spark, self.mart_path) if self._exists(self.mart_path) else self.spark.createDataFrame([], DAILY_MART_SCHEMA)


def _on_dates(dates: set[dt.date | None]) -> Column:
    """Whether a row's sale date, NULL included, is one of ``dates``."""
    known = F.coalesce(F.col("sale_date").isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col("sale_date").isNull() if None in dates else known


def all_loads(sources: RetailSources) -> list[dt.date]:
    """Distinct load dates of the three sales sources (one row per day of drops)."""
    dates = (sources.store_pos_lines.select("load_date")
             .unionByName(sources.web_orders.select("load_date"))
             .unionByName(sources.order_api_pages.select("load_date"))
             .where(F.col("load_date").isNotNull()).distinct())
    return sorted(r["load_date"] for r in dates.collect())


def _fact_schema(extra: str) -> T.StructType:
    return T.StructType([
        T.StructField("sale_id", T.StringType()), T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY), T.StructField("total_amount", MONEY),
        T.StructField("sale_date", T.DateType()), T.StructField("channel", T.StringType()),
        T.StructField("customer_id", T.StringType()), T.StructField("region", T.StringType()),
        *T.StructType.fromDDL(extra).fields,
    ])


def apply_loads_in_turn(spark: SparkSession, sources: RetailSources, root: str,
                        loads: Iterable[dt.date] | None = None, loads_per_batch: int = 31,
                        refresh_mart: bool = False,
                        compact_every: int | None = None) -> IncrementalFact:
    """Apply ``loads`` (default: all) in ascending batches and return the state."""
    state = IncrementalFact(spark, root)
    todo = sorted(loads) if loads is not None else all_loads(sources)
    for n, i in enumerate(range(0, len(todo), loads_per_batch), start=1):
        state.apply(sources, todo[i:i + loads_per_batch], refresh_mart=refresh_mart)
        if compact_every and n % compact_every == 0:
            state.compact()
    return state
