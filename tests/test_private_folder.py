"""A local session without a shared folder still runs jobs that store tables."""

from __future__ import annotations

import os
import subprocess
import sys

from data_folder import data_dir

JOB = """
import sys
from shipshape.plans.star_jobs import build_dim_customer
from shipshape.session import build_session
spark = build_session(master="local[2]")
assert build_dim_customer(spark, sys.argv[1]).count() > 0
"""


def test_storing_job_without_a_configured_folder():
    subprocess.run([sys.executable, "-c", JOB, os.path.join(data_dir(), "sf0.001")], check=True,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}, timeout=300)
