from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from data_folder import data_dir
from shipshape.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shipshape-tests-")
    builder = SparkSession.builder.master("local[4]").appName("shipshape-tests")
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")}
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
