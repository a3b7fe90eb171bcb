"""Namespaced Parquet tables under one root folder.

``raw`` holds loaded extracts and ``analytics`` the star schema, as two
directories under a shared root (HDFS, S3 or any Hadoop-compatible store).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shipshape.sources import versions

RAW = "raw"
ANALYTICS = "analytics"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def folder(self, namespace: str, table: str) -> str:
        """Where the table belongs; its data may be in a newer version beside it."""
        return f"{self.root.rstrip('/')}/{namespace}/{table}"

    def path(self, namespace: str, table: str) -> str:
        """The folder that holds the table's data now."""
        return versions.current_version(self.spark, self.folder(namespace, table))

    def exists(self, namespace: str, table: str) -> bool:
        return path_exists(self.spark, self.path(namespace, table))

    def table(self, namespace: str, table: str, schema=None) -> DataFrame:
        """Read a stored table; ``schema`` (when given) also covers a table
        whose folder holds no data files yet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(namespace, table))

    def save(self, df: DataFrame, namespace: str, table: str, mode: str = "errorifexists",
             partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a table and return the stored table.

        ``errorifexists`` is CREATE TABLE AS SELECT, ``overwrite`` is CREATE OR
        REPLACE, ``ignore`` is CREATE TABLE IF NOT EXISTS and ``append`` is
        INSERT INTO (by column name when the table exists). Files are compressed with zstd:
        ids of random hex digits take about half the room that they take with Snappy.
        """
        path = self.path(namespace, table)
        if mode == "append" and self.exists(namespace, table):
            df = df.select(*self.table(namespace, table).columns)
        writer = df.write.mode(mode).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.table(namespace, table)
