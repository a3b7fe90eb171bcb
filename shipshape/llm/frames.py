"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.session import ensure_checkpoint_dir, work_dir

# Rows of a few machine words each that a broadcast may hold.
BROADCAST_ROWS = 500_000


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    several readers, or a retry after a lost executor, do not compute it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table of its own in the shared work folder. Spark then plans by its
    true size, also after many rounds of joins, where a checkpoint's estimate has multiplied."""
    path = work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``rows`` rows; a larger one is
    left to a shuffled join. Pass a stored or cheap frame: its rows are counted."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
