"""Folders that are replaced as a whole, without a moment in which readers find nothing.

A new version is written beside ``root`` and counts once its marker exists. Markers are
single small files, which file systems and object stores create at once or not at all; a
writer that stops before leaves readers with the old version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

MARKERS = "versions"
# Folders that this process has made, the only ones that it may remove.
_made: set[str] = set()


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _markers(spark: SparkSession, root: str) -> list[str]:
    fs, folder = _located(spark, f"{root}-{MARKERS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, root: str) -> str:
    """The folder that holds the data of ``root``: its newest version, or itself without any."""
    names = [m for m in _markers(spark, root) if re.fullmatch(r"\d{9}-\w+", m)]
    return f"{root}-{names[-1].partition('-')[2]}" if names else root


def new_version(root: str) -> str:
    """A folder for the next version; nobody reads it before ``publish_version``."""
    path = f"{root}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Let readers of ``root`` see ``version`` from now on. One writer at a time."""
    number = len(_markers(spark, root)) + 1
    fs, marker = _located(spark, f"{root}-{MARKERS}/{number:09d}-{version.rpartition('-')[2]}")
    fs.create(marker, False).close()


def note_made(spark: SparkSession, path: str) -> None:
    """Remember ``path`` as made by this process if it does not exist yet; call before writing."""
    fs, folder = _located(spark, path)
    if not fs.exists(folder):
        _made.add(path)


def drop_made(spark: SparkSession, path: str) -> bool:
    """Remove a replaced folder if this process has made it; others stay for their owner."""
    if path not in _made:
        return False
    _made.discard(path)
    fs, folder = _located(spark, path)
    return bool(fs.delete(folder, True))
