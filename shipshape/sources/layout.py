"""Order-keyed storage layout for the tables an incremental refresh re-reads.

A refresh batch needs the lines and reviews of the orders it touches only.
Stored flat, every batch scans them whole. Stored partitioned by a hash
bucket of ``order_id``, a batch lists the buckets of its touched orders (at
most the bucket count, so a bounded list) and reads only those partitions:
static partition pruning on the Parquet scan. Small frequent batches then
read a small share of the table.

Rows of one bucket are spread over a few writer tasks by a salt taken from a
hash of the whole row, so an order holding a large share of all rows is not
written by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_BUCKET = "order_bucket"
DEFAULT_BUCKETS = 1024
DEFAULT_SALT_WAYS = 8


def order_bucket(buckets: int, col: str = "order_id") -> Column:
    """Bucket of an order id: a 64-bit hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_by_order(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS, mode: str = "errorifexists",
                   salt_ways: int = DEFAULT_SALT_WAYS) -> None:
    """Store ``df`` partitioned by the bucket of its order_id."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_ways))
    (df.withColumn(ORDER_BUCKET, order_bucket(buckets))
     .repartition(F.col(ORDER_BUCKET), salt)
     .write.mode(mode).partitionBy(ORDER_BUCKET).parquet(path))


def rows_of_orders(df: DataFrame, orders: DataFrame, buckets: int | None) -> DataFrame:
    """Rows of ``df`` whose order_id is in ``orders``.

    When ``df`` carries the order bucket, only the touched buckets are read:
    their numbers (at most ``buckets`` values) become a partition filter.
    """
    if buckets and ORDER_BUCKET in df.columns:
        wanted = [r[0] for r in orders.select(order_bucket(buckets)).distinct().collect()]
        df = df.where(F.col(ORDER_BUCKET).isin(wanted)).drop(ORDER_BUCKET)
    elif ORDER_BUCKET in df.columns:
        df = df.drop(ORDER_BUCKET)
    return df.join(orders.select("order_id"), "order_id", "left_semi")
