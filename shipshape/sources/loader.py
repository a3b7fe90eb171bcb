"""Load staged files into the raw layer exactly once.

Every loaded file's rows go to their own partition of the raw table
(``_file_key``, a hash of the file path), written with dynamic partition
overwrite. A retry after a failure therefore rewrites the same partitions
instead of appending twice. A file counts as loaded only once its row counts
are in the manifest, which is written last; files already in the manifest are
skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape import schemas
from shipshape.sources import csv, landing, versions
from shipshape.sources.splits import source_path
from shipshape.sources.warehouse import RAW, Warehouse

FILE_KEY = "_file_key"
MANIFEST = "_loaded_files"
QUARANTINE = "_quarantine"
WRITER_LINES = 1_000_000
WHOLE_BYTES = 128 << 20


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def file_key(path_col: str) -> F.Column:
    """Partition key of a loaded file: SHA-256 of its path (hex)."""
    return F.sha2(F.col(path_col), 256)


def _write_partitions(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FILE_KEY).parquet(path))


def _write_by_file(df: DataFrame, path: str, *unstored: str) -> None:
    """Write rows (with file_path and line_no) to the partition of their file, one output
    file for every WRITER_LINES lines: output grows with the data, not with the number of
    tasks, and a large file has many writers."""
    _write_partitions(df.withColumn(FILE_KEY, file_key("file_path"))
                      .repartition(F.col(FILE_KEY), F.floor(F.col("line_no") / WRITER_LINES))
                      .drop(*unstored), path)


def _manifest(warehouse: Warehouse) -> DataFrame | None:
    return warehouse.table(RAW, MANIFEST) if warehouse.exists(RAW, MANIFEST) else None


def _record_files(warehouse: Warehouse, entries: DataFrame) -> None:
    """Add manifest rows; the manifest is partitioned by table so that a
    reload can replace one table's entries without reading the rest."""
    stamped = entries.withColumn("loaded_at", F.lit(_now()))
    (stamped.write.mode("append").partitionBy("table_name")
     .parquet(warehouse.path(RAW, MANIFEST)))


def stored_schema(table: str) -> T.StructType:
    """A loaded raw table's layout: declared columns plus the file partition key."""
    return T.StructType([*schemas.RAW_SCHEMAS[table].fields, T.StructField(FILE_KEY, T.StringType(), True)])


def create_raw_tables(spark: SparkSession, warehouse: Warehouse) -> None:
    """Declare the six typed raw tables, empty, where they do not exist yet
    (CREATE TABLE IF NOT EXISTS)."""
    for table in schemas.RAW_SCHEMAS:
        if not warehouse.exists(RAW, table):
            (spark.createDataFrame([], stored_schema(table)).write.mode("ignore")
             .partitionBy(FILE_KEY).parquet(warehouse.path(RAW, table)))


def raw_table(warehouse: Warehouse, table: str, with_key: bool = False) -> DataFrame:
    """A loaded raw table with its declared columns (and the file key when asked)."""
    df = warehouse.table(RAW, table, stored_schema(table))
    cols = schemas.RAW_SCHEMAS[table].fieldNames()
    return df.select(*cols, FILE_KEY) if with_key else df.select(*cols)


def _read_csv_files(spark: SparkSession, paths: list[str], schema: T.StructType,
                    whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Rows of staged CSV files, each split across tasks. Of those with a line break inside
    quotes, files up to ``whole_bytes``, which fit one task, are read as a whole."""
    broken = (spark.read.text(paths).where(F.col("value").rlike(landing.OPENS))
              .select(source_path().alias("file_path"), F.col("_metadata.file_size")).distinct())
    sizes = {row.file_path: row.file_size for row in broken.collect()}
    plain = [p for p in paths if p not in sizes]
    small = [p for p in paths if sizes.get(p, whole_bytes + 1) <= whole_bytes]
    large = [p for p in paths if sizes.get(p, 0) > whole_bytes]
    parts = [csv.read_staged_csv(spark, found, schema, multi_line)
             for found, multi_line in ((plain, False), (small, True)) if found]
    if large:
        parts.append(csv.read_split_csv(spark, large, schema))
    return reduce(DataFrame.unionByName, parts)


def load_csv_table(spark: SparkSession, warehouse: Warehouse, table: str, path: str,
                   reload: bool = False) -> DataFrame:
    """COPY INTO for one raw table: load the staged CSV files under ``path``
    that are not in the manifest yet; ``reload`` first empties the table and
    forgets its loaded files (TRUNCATE + COPY). A reload writes a new version of
    the table, which readers see once it is whole; after a stop midway they still
    have the old rows. Returns the manifest rows of
    the files loaded by this call (file, table_name, rows_loaded, rows_rejected).
    """
    folder, target = warehouse.folder(RAW, table), warehouse.path(RAW, table)
    files = csv.list_files(spark, path).select(F.col("path").alias("file_path"))
    manifest = None if reload else _manifest(warehouse)
    if manifest is not None:
        done = manifest.where(F.col("table_name") == table).select("file_path")
        files = files.join(done, "file_path", "left_anti")
    # Spark's own file index holds the paths of a read on the driver, too.
    new_paths = [r.file_path for r in files.collect()]
    if not new_paths:
        return spark.createDataFrame([], "file_path string, table_name string, rows_loaded bigint, "
                                         "rows_rejected bigint")
    rows = _read_csv_files(spark, new_paths, schemas.RAW_SCHEMAS[table]).withColumn(FILE_KEY, file_key("source_file"))
    if reload:
        replaced, target = target, versions.new_version(folder)
        rows.drop("source_file").write.partitionBy(FILE_KEY).parquet(target)
        versions.publish_version(spark, folder, target)
        versions.drop_made(spark, replaced)
    else:
        versions.note_made(spark, target)
        _write_partitions(rows.drop("source_file"), target)
    keys = spark.createDataFrame([(p,) for p in new_paths], "file_path string").withColumn(
        FILE_KEY, file_key("file_path"))
    # Only the new files' partitions are read (dynamic partition pruning).
    counts = (warehouse.table(RAW, table, stored_schema(table)).join(keys, FILE_KEY, "left_semi")
              .groupBy(FILE_KEY).agg(F.count(F.lit(1)).alias("rows_loaded")))
    entries = (keys.join(counts, FILE_KEY, "left")
               .select("file_path", F.lit(table).alias("table_name"),
                       F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
                       F.lit(0).cast("long").alias("rows_rejected")))
    if reload:
        (entries.withColumn("loaded_at", F.lit(_now()))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name").parquet(warehouse.path(RAW, MANIFEST)))
    else:
        _record_files(warehouse, entries)
    return entries


def load_landing_lines(spark: SparkSession, warehouse: Warehouse, lines: DataFrame,
                       stage: str = "landing") -> DataFrame:
    """Load every staged file (delivered as text lines) not yet in the
    manifest: good records are appended to the raw orders, order_items and
    order_reviews tables, bad ones quarantined with file and line number.
    Returns the manifest: one row per loaded file with its loaded and
    rejected record counts.
    """
    manifest = _manifest(warehouse)
    if manifest is not None:
        lines = lines.join(manifest.select("file_path").distinct(), "file_path", "left_anti")
    # The assembled records are kept for this load only, in a folder of its own.
    staging = f"landing_records_{uuid.uuid4().hex}"
    staged = warehouse.save(landing.records(lines, stage), "staging", staging)
    for table in landing.LANDING_TABLES:
        _write_by_file(landing.good_records(staged, table), warehouse.path(RAW, table), "line_no")
    bad = landing.bad_records(staged)
    _write_by_file(bad, warehouse.path(RAW, QUARANTINE))
    per_file = (staged.select("file_path", F.lit(1).alias("read"), F.lit(0).alias("bad"))
                .unionAll(bad.select("file_path", F.lit(0), F.lit(1)))
                .groupBy("file_path").agg((F.sum("read") - F.sum("bad")).alias("rows_loaded"),
                                          F.sum("bad").alias("rows_rejected")))
    files = lines.select("file_path").distinct().select(
        "file_path", landing.table_of(F.col("file_path"), stage).alias("table_name"))
    entries = (files.join(per_file, "file_path", "left")
               .select("file_path", "table_name",
                       F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
                       F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected")))
    _record_files(warehouse, entries)
    _drop_staging(spark, warehouse.path("staging", staging))
    return warehouse.table(RAW, MANIFEST).select("file_path", "table_name", "rows_loaded", "rows_rejected")


def _drop_staging(spark: SparkSession, path: str) -> None:
    """Remove the staging folder that this load has created."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
