"""Write semantics of the star-schema jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from data_folder import data_dir
from oracle import assert_same_bag
from shipshape.operators import star
from shipshape.plans import star_jobs
from shipshape.plans.star_jobs import materialize_star
from shipshape.sources.raw import raw_tables
from shipshape.sources.warehouse import ANALYTICS, Warehouse

ROOT = os.path.join(data_dir(), "odd")


def test_rerun_keeps_dimensions_and_replaces_fact(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="star-"))
    first = sorted(map(tuple, materialize_star(spark, ROOT, wh).collect()))
    second = sorted(map(tuple, materialize_star(spark, ROOT, wh).collect()))
    assert first == second
    counts = dict(first)
    raw = raw_tables(spark, ROOT)
    assert counts["fact_orders"] == star.fact_orders(raw.orders, raw.order_items, raw.order_reviews).count()
    assert counts["dim_date"] == 1200
    assert os.path.isdir(wh.path(ANALYTICS, "fact_orders"))


def test_dimension_write_fails_if_it_exists(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="star-"))
    dim = star.dim_seller(raw_tables(spark, ROOT).sellers)
    wh.save(dim, ANALYTICS, "dim_seller")
    with pytest.raises(Exception):
        wh.save(dim, ANALYTICS, "dim_seller")


def test_dimensions_keep_every_attribute_combination(spark):
    raw = raw_tables(spark, ROOT)
    dim = star.dim_customer(raw.customers)
    want = raw.customers.select("customer_id", "customer_city", "customer_state").distinct().count()
    assert dim.count() == want
    assert dim.count() > dim.select("customer_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calendar_coverage_matches_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same_bag(star_jobs.dim_date_coverage(spark, root), root, star_jobs.DIM_DATE_COVERAGE_SQL)


def test_stored_ids_take_less_room_than_their_digits(spark):
    """Tables hold up to four ids of 32 hex digits a row, each worth 16 bytes."""
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="room-"))
    ids = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    assert warehouse.save(ids, ANALYTICS, "ids").count() == 20_000
    folder = warehouse.path(ANALYTICS, "ids")
    stored = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet"))
    assert stored < 24 * 20_000
