"""Staged CSV lines: manifest, records, typed rows and rejects."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest

import csv_rules
from data_folder import data_dir
from oracle import assert_same_bag
from shipshape.plans import ingest_jobs
from shipshape.sources import landing

SCALES = ["sf0.01", "odd"]


def _lines(root):
    df = pd.read_parquet(os.path.join(root, "landing_files.parquet"))
    return list(df.itertuples(index=False, name=None))


def _norm(row):
    return tuple(None if (isinstance(v, float) and v != v) else v for v in row)


@pytest.mark.parametrize("scale", SCALES)
def test_manifest_matches_sql(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same_bag(ingest_jobs.stage_file_manifest(spark, root), root, ingest_jobs.STAGE_FILE_MANIFEST_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_parsed_and_rejected_match_sequential_reading(spark, scale):
    root = os.path.join(data_dir(), scale)
    good, bad = csv_rules.parse_files(_lines(root))
    jobs = {"orders": ingest_jobs.landing_orders_parsed, "order_items": ingest_jobs.landing_items_parsed,
            "order_reviews": ingest_jobs.landing_reviews_parsed}
    for table, job in jobs.items():
        got = Counter(_norm(tuple(r)) for r in job(spark, root).collect())
        want = Counter(_norm(g[1:]) for g in good if g[0] == table)
        assert got == want, table
        assert want, table
    rej = ingest_jobs.landing_rejects(spark, root)
    got_bad = Counter((r.file_path, r.line_no, r.table_name, r.record) for r in rej.collect())
    assert got_bad == Counter(bad)
    assert bad


# Made-up staged file for the test: quoting, multi-line messages, null tokens
# and bad values.
REVIEWS_FILE = [
    "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date",
    'r1,o1,5,,"box, ""ok""',
    'thanks",2018-01-10 00:00:00',
    "r2,o2,NULL,NULL,\"NULL\",2018-01-10",
    'r3,o3,cinco,,x,2018-01-10',
    'r4,o4,4,"",' + '"ends\\",2018-01-10 01:02:03\r',
    'r5,o5,4,,x,2018-13-10',
    'r6,o6,4,,x,2018-01-10,extra',
    'r7,o7,3,,"multi\r',
    'line",2018-02-01',
]


def test_hand_made_review_file(spark):
    path = "landing/order_reviews/2018-01-10/reviews-test.csv"
    lines = spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(REVIEWS_FILE)],
                                  "file_path string, line_no int, line string")
    good = {r.review_id: r for r in landing.parsed(lines, "order_reviews").collect()}
    assert set(good) == {"r1", "r2", "r4", "r7"}
    assert good["r1"].review_comment_message == 'box, "ok"\nthanks'
    assert good["r1"].line_no == 2 and good["r1"].review_comment_title is None
    assert good["r2"].review_score is None and good["r2"].review_comment_message is None
    assert good["r2"].review_creation_date == dt.datetime(2018, 1, 10)
    assert good["r4"].review_comment_message == "ends\\"
    assert good["r7"].review_comment_message == "multi\r\nline"
    rejected = {r.line_no: r.reason for r in landing.rejects(lines).collect()}
    assert rejected == {5: "bad_value", 7: "bad_value", 8: "field_count"}


def test_blocked_scan_handles_records_across_blocks(spark):
    path = "landing/order_reviews/2018-01-10/reviews-blocks.csv"
    lines = spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(REVIEWS_FILE)],
                                  "file_path string, line_no int, line string")
    small = landing.records(lines, block=2)
    large = landing.records(lines)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


# Made-up staged lines: quotes inside unquoted fields, alone and in pairs, next to a quoted
# message over two lines.
STRAY_QUOTES = [
    "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date",
    'r1,o1,5,,tela 32" boa,2018-01-10',
    "r2,o2,4,,ok,2018-01-10",
    'r3,o3,4,,de 5" a 7",2018-01-10',
    'r4,o4,3,,"duas, 9""',
    'linhas",2018-01-10',
    'r5,o5,2,a"b,"x",2018-01-10',
    "r6,o6,1,,fim,2018-01-10",
]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_a_quote_inside_an_unquoted_field_is_text(spark, block):
    path = "landing/order_reviews/2018-01-11/order_reviews-a1.csv"
    lines = spark.createDataFrame([(path, i, line) for i, line in enumerate(STRAY_QUOTES, 1)],
                                  "file_path string, line_no int, line string")
    recs = landing.records(lines, block=block)
    good, bad = landing.good_records(recs, "order_reviews"), landing.bad_records(recs)
    assert bad.count() == 0
    assert {r.review_id: r.review_comment_message for r in good.collect()} == {
        "r1": 'tela 32" boa', "r2": "ok", "r3": 'de 5" a 7"', "r4": 'duas, 9"\nlinhas', "r5": "x", "r6": "fim"}
