"""Readers for the raw layer stored as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shipshape import schemas

# Raw table -> file name (without ``.parquet``) of the marketplace extract.
DEFAULT_LAYOUT = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "order_reviews": "order_reviews",
    "customers": "shop_customers",
    "sellers": "shop_sellers",
    "products": "shop_products",
    "order_changes": "order_changes",
    "landing_files": "landing_files",
    "late_order_items": "late_order_items",
    "late_order_reviews": "late_order_reviews",
}

SCHEMAS = {
    **schemas.RAW_SCHEMAS,
    "order_changes": schemas.ORDER_CHANGES,
    "landing_files": schemas.LANDING_LINES,
    "late_order_items": schemas.LATE_ORDER_ITEMS,
    "late_order_reviews": schemas.LATE_ORDER_REVIEWS,
}


def table_path(root: str, table: str, layout: dict[str, str] | None = None) -> str:
    """Location of raw ``table`` under ``root``."""
    name = (layout or DEFAULT_LAYOUT).get(table, table)
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               layout: dict[str, str] | None = None) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filter
    pushdown reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table, layout))


@dataclass(frozen=True)
class RawTables:
    """Lazily read raw tables of one folder."""

    spark: SparkSession
    root: str
    layout: dict[str, str] | None = None

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return read_table(self.spark, self.root, table, self.layout)


def raw_tables(spark: SparkSession, root: str, layout: dict[str, str] | None = None) -> RawTables:
    return RawTables(spark, root, layout)
