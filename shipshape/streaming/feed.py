"""The order change feed as a Structured Streaming source, and the streaming
jobs over it that need no other table: redelivery removal and per-day counts.

Every job runs with ``trigger(availableNow=True)``: it consumes what arrived
since its checkpoint and stops, so a scheduler can start it daily and a run
with nothing new does no batch. Progress and state live in the checkpoint
folder; sinks are written idempotently per batch id, so a replayed batch after
a failure changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape import schemas
from shipshape.operators.changes import with_previous_max
from shipshape.sources.warehouse import path_exists
from shipshape.streaming.seen import first_deliveries


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_changes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the change feed stored as Parquet under ``path``."""
    return read_arrivals(spark, path, schemas.ORDER_CHANGES, max_files_per_trigger)


def read_arrivals(spark: SparkSession, path: str, schema: T.StructType | str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet rows under ``path`` (a folder receiving new
    files, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(stream: DataFrame, checkpoint: str,
                  batch: Callable[[DataFrame, int], None] | None = None,
                  sink_path: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop; re-raise a failure."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_changes(spark: SparkSession, feed_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Write each change of the feed once to ``out_path``.

    Seen change_seq values are streaming state, kept as ranges, so a redelivery
    arriving in any later run is dropped too.
    """
    stream = first_deliveries(read_changes(spark, feed_path), "change_seq")
    run_available(stream, checkpoint, sink_path=out_path)
    return spark.read.schema(schemas.ORDER_CHANGES).parquet(out_path)


def daily_change_counts(spark: SparkSession, feed_path: str, work: str,
                        lateness_hours: int = 72) -> DataFrame:
    """Changes per commit day and change type, dropping rows committed more
    than ``lateness_hours`` before the latest commit received ahead of them.

    The rule is applied row by row in change_seq order, whatever the batch
    sizes: inside a batch by a running maximum over change_seq, across
    batches through the carried maximum of earlier batches. Counts are added
    per batch; a day is published to ``final`` once the carried maximum is
    ``lateness_hours`` past its end, i.e. once it can no longer receive rows.
    Returns the counts over everything consumed so far (published and open days).
    """
    counts_path, marks_path, final_path = f"{work}/counts", f"{work}/marks", f"{work}/final"

    lag = F.make_dt_interval(F.lit(0), F.lit(lateness_hours))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Read the feed and its redelivery state once, not once for every result.
        batch = batch.persist()
        try:
            count_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        carry = _carried_max(session, marks_path, F.col("batch_id") < batch_id)
        marked = with_previous_max(batch, carry)
        counted = marked.where(F.col("prev_max_changed_at").isNull()
                               | (F.col("changed_at") >= F.col("prev_max_changed_at") - lag))
        _write_batch(counted.groupBy(F.to_date("changed_at").alias("change_day"), "change_type")
                     .agg(F.count(F.lit(1)).alias("n_changes")), batch_id, counts_path)
        high = F.max("changed_at") if carry is None else F.greatest(F.max("changed_at"), carry)
        _write_batch(batch.agg(high.alias("max_changed_at")), batch_id, marks_path)
        watermark = _carried_max(session, marks_path, F.col("batch_id") <= batch_id) - lag
        closed = _totals(session, counts_path).where(
            F.date_add("change_day", 1).cast("timestamp_ntz") <= watermark)
        if path_exists(session, final_path):
            published = (session.read.parquet(final_path).where(F.col("batch_id") < batch_id)
                         .select("change_day", "change_type"))
            closed = closed.join(published, ["change_day", "change_type"], "left_anti")
        _write_batch(closed, batch_id, final_path)

    stream = first_deliveries(read_changes(spark, feed_path), "change_seq")
    run_available(stream, f"{work}/checkpoint", batch=per_batch)
    return _totals(spark, counts_path)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch's rows as partition ``batch_id`` (a replay overwrites it)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(path))


def _carried_max(spark: SparkSession, marks_path: str, which):
    """The greatest changed_at of the selected earlier batches, as a scalar
    subquery (null when there is none)."""
    if not path_exists(spark, marks_path):
        return None
    return spark.read.parquet(marks_path).where(which).select(F.max("max_changed_at")).scalar()


def _totals(spark: SparkSession, counts_path: str) -> DataFrame:
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "change_day date, change_type string, n_changes bigint")
    return (spark.read.parquet(counts_path).groupBy("change_day", "change_type")
            .agg(F.sum("n_changes").cast("long").alias("n_changes")))
