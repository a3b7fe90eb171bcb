"""The corpus cleaning pipeline, stage by stage and as a whole, on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shipshape.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, toxic string, term string"
DRAW = random.Random(11)
ITEM = "seven wise owls watched the quiet harbour while the old lamps burned low"


def prose(words: int = 40) -> str:
    return " ".join(f"word{DRAW.randrange(5000)}" for _ in range(words))


# Made-up abuse and a made-up credential.
ABUSE = [f"{prose(10)} grumblefink {prose(10)} snorkwit {prose(5)}" for _ in range(40)]
CLEAN = [prose() for _ in range(80)]
SECRET = f"{prose(30)} password = hunter2hunter2 {prose(3)}"
LONG = prose(60_000)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents (extra columns have names that stages use), labels and benchmark."""
    texts = dict(enumerate(ABUSE)) | dict(enumerate(CLEAN, 100))
    texts |= {300: CLEAN[0], 301: CLEAN[0].upper(), 302: f"{prose()} {ITEM} {prose()}", 303: SECRET, 304: LONG,
              305: None, 306: ""}
    rows = [(i, t, None, None, len(t or ""), "a", "b", "c") for i, t in texts.items()]
    rows += [(None, prose(), "en", "web", None, None, None, None), rows[-5]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in texts if i < 300] + [(300, None)],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, corpus) -> list:
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    out = stage(spark, docs, corpus)
    assert out.columns == docs.columns
    return sorted((r.doc_id for r in out.collect()), key=lambda i: (i is None, i))


def test_each_stage_drops_what_it_names(spark, corpus):
    everything = kept(lambda spark, docs, root: docs, spark, corpus)
    without = lambda *gone: [i for i in everything if i not in gone]
    assert kept(corpus_pipeline.drop_toxic, spark, corpus) == without(*range(40))
    once = list(dict.fromkeys(without(300, 301, 306)))
    assert kept(corpus_pipeline.drop_near_duplicates, spark, corpus) == once
    assert kept(corpus_pipeline.drop_contaminated, spark, corpus) == without(302)
    assert kept(corpus_pipeline.redact_secrets, spark, corpus) == everything


def test_one_row_of_every_near_duplicate_group_stays(spark, corpus):
    one, two, three = prose(), prose(), prose()
    rows = [(1, one), (1, one), (1, two), (2, two), (3, three), (3, one), (None, three), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, one), (1, two), (3, three), (None, None)], key=str)


def test_redaction_changes_only_texts_with_secrets(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    out = corpus_pipeline.redact_secrets(spark, docs, corpus)
    changed = out.exceptAll(docs).collect()
    assert [r.doc_id for r in changed] == [303]
    assert "hunter2" not in changed[0].text and changed[0].n_chars == len(changed[0].text)


def test_tokens_that_lose_text_are_an_error(spark, corpus, monkeypatch):
    monkeypatch.setattr(bpe, "encode_and_decode", lambda text, tokenizer: F.struct(
        F.lit(b"").alias("tokens"), F.substring(text, 2, 1_000_000).alias("decoded")))
    with pytest.raises(Exception, match="do not give back the text"):
        corpus_pipeline.tokenize(spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus).collect()


def test_whole_run(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) == {*range(100, 180), 303, 304, 305, None}
    assert rows[304].text == LONG and rows[305].n_tokens == 0
    assert all(len(np.frombuffer(r.tokens, "<u4")) == r.n_tokens for r in rows.values())
    decoded = bpe.decode_tokens(F.col("tokens"), bpe.load_tokenizer(spark))
    assert out.where(decoded != F.coalesce("text", F.lit(""))).count() == 0


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
