"""Classes that only have long texts are learned; long texts are redacted in linear time."""

from __future__ import annotations

import random
import time

import pandas as pd
from pyspark.sql import functions as F

from shipshape.llm import decontaminate, langid, secret_scan, toxicity

DRAW = random.Random(21)


def _prose(words: list[str], count: int) -> str:
    return " ".join(DRAW.choice(words) for _ in range(count))


def test_a_language_with_long_texts_only(spark):
    english, french = "the and of that with this from have".split(), "les des une dans pour avec cette être".split()
    rows = [(_prose(english, 30), "en") for _ in range(40)] + [(_prose(french, 6000), "fr") for _ in range(8)]
    model = langid.train(spark.createDataFrame(rows, "text string, lang string"))
    got = spark.createDataFrame([(_prose(french, 30),), (_prose(english, 30),)], "text string").select(
        langid.predict(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang_pred for r in got] == ["fr", "en"]


def test_toxic_texts_that_are_all_long(spark):
    words = [f"word{i}" for i in range(3000)]
    # Made-up abuse.
    texts = [f"{_prose(words, 1500)} grumblefink {_prose(words, 1500)} snorkwit {_prose(words, 20)}" for _ in range(30)]
    texts += [_prose(words, 300) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(110)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = docs.where(toxicity.toxicity_score(F.col("text"), model) >= 0.5)
    assert {r.doc_id for r in found.collect()} == set(range(30))


def test_redaction_of_long_texts(spark):
    # Made-up credentials and a made-up digest.
    digest = "0123456789abcdef" * 2
    text = "".join(f"token={i:06d}x, plain {digest} " for i in range(40_000))
    docs = spark.createDataFrame(pd.DataFrame({"text": [text, None, "nothing"]}), "text string")
    spans = secret_scan.without_digests(secret_scan.secret_spans(F.col("text"), secret_scan.load_ranks(spark)))
    started = time.monotonic()
    got = [r[0] for r in docs.select(secret_scan.redact(F.col("text"), spans)).collect()]
    assert got == [f"[SECRET], plain {digest} " * 40_000, None, "nothing"]
    assert time.monotonic() - started < 60


def test_no_items_count_as_none_in_any_mode(spark):
    docs = spark.createDataFrame([(1, "clean words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert decontaminate.contamination(docs, items).first().n_items == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
