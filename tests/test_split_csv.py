"""Large CSV files with line breaks inside quotes are read by many tasks, with the same rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.sources import csv, loader
from shipshape.sources.splits import split_records

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("a", T.StringType()),
                       T.StructField("b", T.StringType())])


def _stage(rows: list[str], ending: str = "\n", header: str = "id,a,b") -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="split-"), "reviews of May.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(ending.join([header, *rows]) + ending)
    return path


def _rows(seed: int, count: int) -> list[str]:
    """Made-up records: quoted and plain fields with breaks, commas, quotes and accents."""
    pick = random.Random(seed)

    def field() -> str:
        text = "".join(pick.choices(["x", "é", ",", "\n", '""', "yes, no", "\n\n", "\r\n"], k=pick.randrange(12)))
        return pick.choice([f'"{text}"', "plain", 'pla"in', "", "NULL", '""'])
    return [f"{i},{field()},{field()}" for i in range(count)]


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_files_give_the_same_rows(spark, small_splits, ending):
    rows = _rows(3, 150)
    # One record is longer than several splits, and the file ends in one with breaks.
    rows[70] = '70,"' + "a long message\n" * 60 + '",end'
    path = _stage([*rows, '150,"last\nline",x'], ending)
    want = csv.read_staged_csv(spark, path, SCHEMA).collect()
    got = csv.read_split_csv(spark, path, SCHEMA).collect()
    assert len(want) == 151 and sorted(got, key=lambda r: r.id) == sorted(want, key=lambda r: r.id)


def test_one_file_is_read_by_several_tasks(spark, small_splits):
    path = _stage(_rows(5, 400))
    tasks = split_records(spark, path).select(F.spark_partition_id().alias("task")).groupBy("task").count()
    counts = [row["count"] for row in tasks.collect()]
    assert sum(counts) == 400 and len(counts) > 20 and max(counts) < 50


def test_a_header_across_splits_is_no_record(spark, small_splits):
    path = _stage(["1,x,y"], header='id,"' + "a\n" * 200 + '",b')
    assert [tuple(row)[:3] for row in csv.read_split_csv(spark, path, SCHEMA).collect()] == [(1, "x", "y")]


def test_a_record_with_too_many_fields_fails(spark):
    with pytest.raises(Exception, match="(?i)malformed"):
        csv.read_split_csv(spark, _stage(['1,"x\ny",z,more']), SCHEMA).collect()


def test_a_load_splits_large_files(spark):
    large, plain = _stage(_rows(7, 40)), _stage(["900,x,y"])
    paths = [row.path for file in (large, plain) for row in csv.list_files(spark, file).collect()]
    whole = loader._read_csv_files(spark, paths, SCHEMA)
    split = loader._read_csv_files(spark, paths, SCHEMA, whole_bytes=100)
    assert "mapinarrow" in split._jdf.queryExecution().toString().lower()
    assert whole.count() == 41 and whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
