"""The scheduled daily run, end to end.

1. Load every staged file not loaded before into the raw orders, order_items
   and order_reviews tables (bad records quarantined, files recorded in the
   manifest).
2. Apply the order change feed to the order state (streamed, checkpointed).
3. Refresh the fact (date layout) over current orders plus loaded orders,
   given plus loaded lines and reviews. The first run builds it whole; later
   runs rebuild only the orders touched by new feed batches or by rows of the
   files loaded in this run, and those rows supersede the orders' older rows.
   A run that touches nothing skips the refresh.
4. Log the run and publish the headline percentages (kept as per-run sums).

Rerunning on the same day finds nothing new and changes nothing. Each step is
idempotent on its own (load-once manifest, checkpointed stream, fact batches
written to their own partition), and "new" means not yet absorbed by the fact
(recorded with each refresh), so a run stopped anywhere is caught up by the
next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape import schemas
from shipshape.operators import changes as chg
from shipshape.session import work_dir
from shipshape.sources import loader
from shipshape.sources.raw import raw_tables, table_path
from shipshape.sources.warehouse import RAW, Warehouse
from shipshape.streaming.refresh import BATCH, INITIAL_BATCH, FactRefresh, OrderState

LOADED_TABLES = ("orders", "order_items", "order_reviews")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class DailyRun:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.orders = OrderState(spark, f"{self.root}/orders_state")
        self.fact = FactRefresh(spark, f"{self.root}/fact", "changes")

    def _loaded(self, table: str, with_key: bool = False) -> DataFrame:
        """Rows loaded from staged files so far (declared columns, plus the
        file key when asked)."""
        if self.warehouse.exists(RAW, table):
            return loader.raw_table(self.warehouse, table, with_key)
        empty = self.spark.createDataFrame([], schemas.RAW_SCHEMAS[table])
        return empty.withColumn(loader.FILE_KEY, F.lit(None).cast("string")) if with_key else empty

    def current_fact(self) -> DataFrame:
        return self.fact.current_fact()

    def run(self, raw_root: str) -> DataFrame:
        raw = raw_tables(self.spark, raw_root)
        return self.run_with(raw.orders, raw.order_items, raw.order_reviews, raw.landing_files,
                             table_path(raw_root, "order_changes"))

    def run_with(self, snapshot: DataFrame, items: DataFrame, reviews: DataFrame, lines: DataFrame,
                 feed_path: str) -> DataFrame:
        started = _now()
        if not self.orders.initialized():
            self.orders.initialize(snapshot)
        loader.load_landing_lines(self.spark, self.warehouse, lines)
        self.orders.run(feed_path)

        versions = self.orders.versions()
        loaded_files = (self.warehouse.table(RAW, loader.MANIFEST)
                        .select(loader.file_key("file_path").alias(loader.FILE_KEY)).distinct())
        all_items = items.unionByName(self._loaded("order_items"))
        all_reviews = reviews.unionByName(self._loaded("order_reviews"))
        absorbed_versions = self.fact._read("absorbed_versions")
        last = self.fact.last_batch()
        if last is None or absorbed_versions is None:
            # First run (or a first run stopped before it finished): build whole.
            current = chg.live_orders(chg.latest_versions(versions.drop(BATCH)))
            self.fact.build_initial(current.unionByName(self._loaded("orders")), all_items, all_reviews)
            fact_batch, new_files, new_versions = INITIAL_BATCH, loaded_files, versions
        else:
            # New since the fact last absorbed them, not since this run started:
            # a run stopped after loading or merging is caught up by the next one.
            seen_version = absorbed_versions.agg(F.max("max_version")).first()[0]
            absorbed_files = self.fact._read("absorbed_files", before=last + 1)
            new_files = loaded_files.join(absorbed_files.select(loader.FILE_KEY), loader.FILE_KEY, "left_anti")
            new_versions = versions.where(F.col(BATCH) > seen_version)
            touched = new_versions.select("order_id")
            for table in LOADED_TABLES:
                touched = touched.unionByName(
                    self._loaded(table, with_key=True).join(new_files, loader.FILE_KEY, "left_semi")
                    .select("order_id"))
            touched = touched.distinct()
            fact_batch = None
            if not touched.isEmpty():
                fact_batch = max(last, INITIAL_BATCH) + 1
                orders = FactRefresh.current_orders(versions.drop(BATCH), touched).unionByName(
                    self._loaded("orders"))
                self.fact.rebuild_orders(fact_batch, touched, orders, all_items, all_reviews)
        counts = (new_files.count(), new_versions.select(BATCH).distinct().count())
        if fact_batch is not None:
            # Record what the fact now contains; written last, so a stop before
            # this point only makes the next run rebuild the same orders again.
            self.fact._write(versions.agg(F.max(BATCH).alias("max_version")), "absorbed_versions", fact_batch)
            self.fact._write(new_files, "absorbed_files", fact_batch)
        state = "SKIPPED" if fact_batch is None else "SUCCEEDED"
        (self.spark.createDataFrame(
            [(started, _now(), state, *counts)],
            "started_at timestamp_ntz, finished_at timestamp_ntz, state string, new_files long, "
            "feed_batches long")
         .write.mode("append").parquet(f"{self.root}/runs"))
        return self.fact.headline()

    def compact(self) -> DataFrame:
        """Remove superseded order and fact rows from storage, so that it does not grow with
        every run; tbl, rows_before and rows_after.

        Orders and fact are each replaced at once, and neither needs the other's step: a stop
        in between only leaves the second to the next call.
        """
        loaded = self._loaded("orders").count()

        def stored() -> dict[str, int]:
            return {"orders": self.orders.stored().count() + loaded, "fact_orders": self.fact.stored_rows()}

        before = stored()
        self.orders.compact()
        self.fact.compact()
        return self.spark.createDataFrame([(name, before[name], after) for name, after in stored().items()],
                                          "tbl string, rows_before long, rows_after long")

    def runs(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/runs").orderBy(F.desc("started_at"))


def daily_fulfilment_run(spark: SparkSession, root: str) -> DataFrame:
    """Load new staged files, apply order changes, refresh the fact for what
    changed and publish the headline percentages."""
    return DailyRun(spark, work_dir(spark, "daily_fulfilment_run")).run(root)
