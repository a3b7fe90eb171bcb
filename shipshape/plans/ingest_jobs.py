"""Staging-area jobs: the file manifest, parsed and rejected records of the
staged CSV files, and the load-once job that moves them into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import audit
from shipshape.session import work_dir
from shipshape.sources import landing, loader
from shipshape.sources.raw import raw_tables
from shipshape.sources.warehouse import Warehouse

STAGE_FILE_MANIFEST_SQL = """
SELECT file_path, regexp_extract(file_path, '(?:^|/)landing/([^/]+)/', 1) AS table_name,
       count(*) AS n_lines, CAST(sum(strlen(line)) + count(*) - 1 AS BIGINT) AS length
FROM landing_files GROUP BY file_path"""


def stage_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The staged files with table, line count and size: the loading manifest."""
    return landing.file_manifest(raw_tables(spark, root).landing_files)


def landing_orders_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows of the staged orders files."""
    return landing.parsed(raw_tables(spark, root).landing_files, "orders")


def landing_items_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Typed order-line rows of the staged order_items files."""
    return landing.parsed(raw_tables(spark, root).landing_files, "order_items")


def landing_reviews_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Typed review rows of the staged order_reviews files (multi-line messages kept)."""
    return landing.parsed(raw_tables(spark, root).landing_files, "order_reviews")


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staged records that do not fit their table's raw schema, for quarantine."""
    return landing.rejects(raw_tables(spark, root).landing_files)


def load_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every staged file once into the raw tables, quarantining bad records;
    one row per file with its loaded and rejected record counts."""
    warehouse = Warehouse(spark, work_dir(spark, "load_landing_files"))
    return loader.load_landing_lines(spark, warehouse, raw_tables(spark, root).landing_files)


# Raw tables loaded from staged CSV folders, in load order.
RAW_LOAD_ORDER = ("orders", "order_items", "customers", "sellers", "products", "order_reviews")


def load_staged_tables(spark: SparkSession, warehouse: Warehouse, stage_root: str) -> DataFrame:
    """Load ``<stage_root>/<table>/`` CSV files into the six typed raw tables
    (files already loaded are skipped) and count each table's rows."""
    loader.create_raw_tables(spark, warehouse)
    for table in RAW_LOAD_ORDER:
        loader.load_csv_table(spark, warehouse, table, f"{stage_root.rstrip('/')}/{table}")
    return audit.row_counts({table: loader.raw_table(warehouse, table) for table in RAW_LOAD_ORDER})


def reload_table(spark: SparkSession, warehouse: Warehouse, table: str, path: str) -> DataFrame:
    """TRUNCATE and reload one raw table from its staged files."""
    loader.load_csv_table(spark, warehouse, table, path, reload=True)
    return loader.raw_table(warehouse, table)
