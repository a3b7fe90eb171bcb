"""Staged CSV reads, load-once bookkeeping and truncate-reload."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from data_folder import data_dir
from shipshape import schemas
from shipshape.plans import ingest_jobs
from shipshape.sources import csv, loader
from shipshape.sources.raw import raw_tables
from shipshape.sources.warehouse import RAW, Warehouse

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()),
                       T.StructField("m", T.StringType()), T.StructField("ts", T.TimestampNTZType())])

GOOD = ('id,n,m,ts\n'
        'a,5,"x, ""y""\nz",2018-01-10 00:00:00\n'
        'b,NULL,NULL,NULL\n'
        'c,,,\n'
        'd,"","",""\n'
        'e,1,"NULL",2018-01-10\n'
        'f,2,"ends\\",2018-01-10 01:02:03\n')


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_format_rules(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(folder, "good.csv", GOOD)
    rows = {r.id: r for r in csv.read_staged_csv(spark, path, SCHEMA).collect()}
    assert len(rows) == 6
    assert rows["a"].m == 'x, "y"\nz' and rows["a"].n == 5
    for key in "bcd":
        assert (rows[key].n, rows[key].m, rows[key].ts) == (None, None, None)
    assert rows["e"].m is None and rows["e"].ts == dt.datetime(2018, 1, 10)
    assert rows["f"].m == "ends\\"


@pytest.mark.parametrize("text", ["id,n,m,ts\na,1,x,2018-01-10,extra\n", "id,n,m,ts\na,cinco,x,2018-01-10\n"])
def test_bad_record_fails_the_load(spark, text):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(folder, "bad.csv", text)
    with pytest.raises(Exception):
        csv.read_staged_csv(spark, path, SCHEMA).collect()


ORDERS_CSV = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
              "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
              "o1,c1,delivered,2018-01-01 10:00:00,,,2018-01-05 10:00:00,2018-01-10 00:00:00\n"
              "o1,c1,delivered,2018-01-01 10:00:00,,,2018-01-05 10:00:00,2018-01-10 00:00:00\n")


def test_load_once_and_reload(spark):
    stage = tempfile.mkdtemp(prefix="stage-")
    _write(os.path.join(stage, "orders"), "orders of May+June 1.csv", ORDERS_CSV)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = loader.load_csv_table(spark, wh, "orders", os.path.join(stage, "orders"))
    assert [r.rows_loaded for r in first.collect()] == [2]
    again = loader.load_csv_table(spark, wh, "orders", os.path.join(stage, "orders"))
    assert again.count() == 0
    assert loader.raw_table(wh, "orders").count() == 2
    _write(os.path.join(stage, "orders"), "orders-2.csv", ORDERS_CSV.replace("o1", "o2"))
    loader.load_csv_table(spark, wh, "orders", os.path.join(stage, "orders"))
    assert loader.raw_table(wh, "orders").count() == 4
    for _ in range(2):
        reloaded = ingest_jobs.reload_table(spark, wh, "orders", os.path.join(stage, "orders"))
        assert reloaded.count() == 4
    manifest = wh.table(RAW, loader.MANIFEST).where("table_name = 'orders'")
    assert manifest.count() == 2


def test_landing_load_is_once_only(spark):
    root = os.path.join(data_dir(), "sf0.01")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    lines = raw_tables(spark, root).landing_files
    first = sorted(map(tuple, loader.load_landing_lines(spark, wh, lines).collect()))
    sizes = {t: wh.table(RAW, t).count() for t in ("orders", "order_items", "order_reviews", loader.QUARANTINE)}
    second = sorted(map(tuple, loader.load_landing_lines(spark, wh, lines).collect()))
    assert first == second
    assert sizes == {t: wh.table(RAW, t).count() for t in sizes}
    per_file = {r[0]: r for r in first}
    manifest = ingest_jobs.stage_file_manifest(spark, root).collect()
    assert set(per_file) == {m.file_path for m in manifest}
    parsed = (ingest_jobs.landing_orders_parsed(spark, root).count()
              + ingest_jobs.landing_items_parsed(spark, root).count()
              + ingest_jobs.landing_reviews_parsed(spark, root).count())
    assert sum(r[2] for r in first) == parsed
    assert sum(r[3] for r in first) == ingest_jobs.landing_rejects(spark, root).count()


def test_load_retried_after_a_crash_before_the_manifest(spark, monkeypatch):
    root = os.path.join(data_dir(), "sf0.01")
    lines = raw_tables(spark, root).landing_files
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loader.load_landing_lines(spark, clean, lines)

    crashed = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    real = loader._record_files

    def fail(*args, **kwargs):
        raise RuntimeError("simulated failure before the manifest is written")

    monkeypatch.setattr(loader, "_record_files", fail)
    with pytest.raises(RuntimeError):
        loader.load_landing_lines(spark, crashed, lines)
    monkeypatch.setattr(loader, "_record_files", real)
    loader.load_landing_lines(spark, crashed, lines)
    for table in ("orders", "order_items", "order_reviews", loader.QUARANTINE):
        assert sorted(map(tuple, crashed.table(RAW, table).collect()), key=repr) == \
            sorted(map(tuple, clean.table(RAW, table).collect()), key=repr), table


@pytest.mark.parametrize("table, column", [("customers", "customer_city"), ("orders", "order_status")])
def test_line_breaks_survive_in_every_table(spark, table, column):
    names = schemas.RAW_SCHEMAS[table].fieldNames()
    stage = tempfile.mkdtemp(prefix="stage-")
    # Values made up for the test: one file with a line break inside quotes, one without.
    for file, value in (("a.csv", '"two\nlines, ""quoted"""'), ("b.csv", "one 5\" line")):
        row = ",".join(value if name == column else "" for name in names)
        _write(stage, file, ",".join(names) + "\n" + row + "\n")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert {r.rows_loaded for r in loader.load_csv_table(spark, wh, table, stage).collect()} == {1}
    want = {'two\nlines, "quoted"', 'one 5" line'}
    assert {r[column] for r in loader.raw_table(wh, table).collect()} == want
    loader.load_csv_table(spark, wh, table, stage, reload=True)
    assert {r[column] for r in loader.raw_table(wh, table).collect()} == want


def test_a_load_leaves_one_output_file_per_staged_file_and_no_staging(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loader.load_landing_lines(spark, wh, raw_tables(spark, os.path.join(data_dir(), "sf0.01")).landing_files)
    for folder, _, files in os.walk(wh.path(RAW, "orders")):
        assert len([f for f in files if f.endswith(".parquet")]) <= 1, folder
    assert os.listdir(os.path.join(wh.root, "staging")) == []


def test_a_reload_stopped_midway_leaves_the_old_rows(spark, monkeypatch):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="reload-"))
    files = tempfile.mkdtemp(prefix="files-")
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"

    def deliver(*sellers):
        with open(os.path.join(files, "sellers.csv"), "w") as out:
            out.write(header + "".join(f"{s},01000,city,SP\n" for s in sellers))

    def stored():
        return sorted(r.seller_id for r in loader.raw_table(warehouse, "sellers").collect())

    deliver("a", "b")
    loader.load_csv_table(spark, warehouse, "sellers", files)
    deliver("c")

    def stop(*args):
        raise RuntimeError("simulated stop before the new rows are published")
    with monkeypatch.context() as patch:
        patch.setattr("shipshape.sources.versions.publish_version", stop)
        with pytest.raises(RuntimeError):
            loader.load_csv_table(spark, warehouse, "sellers", files, reload=True)
    assert stored() == ["a", "b"]
    loader.load_csv_table(spark, warehouse, "sellers", files, reload=True)
    assert stored() == ["c"]
    loader.load_csv_table(spark, warehouse, "sellers", files, reload=True)
    assert stored() == ["c"]
    assert loader.load_csv_table(spark, warehouse, "sellers", files).count() == 0
