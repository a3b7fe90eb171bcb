"""Shared work folders come from the session's checkpoint setting."""

from __future__ import annotations

from shipshape.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/job-") and second.startswith(root.rstrip("/") + "/job-")
