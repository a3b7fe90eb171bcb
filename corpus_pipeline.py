"""Clean a document corpus for training, stage by stage.

Every stage keeps its result as Parquet in the shared work folder and the next one reads
it back, so a stage never repeats the work before it and a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import bpe, decontaminate, secret_scan, simhash, toxicity
from shipshape.llm.frames import broadcast_if_small, corpus_table, stored
from shipshape.session import work_dir

# Texts that a Python worker gets at a time; Spark's default of 10,000 suits short rows.
TEXTS_AT_ONCE = 250
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _bound_batches(spark: SparkSession) -> None:
    """Keep batches for Python small while a stage runs: documents can be long."""
    spark.conf.set(BATCH_SETTING, str(TEXTS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, lets pass."""
    _bound_batches(spark)
    model = toxicity.train(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those of ``ids``; mostly few, so that texts need not be shuffled.
    Documents without an id stay."""
    return docs.join(broadcast_if_small(stored(ids.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the first by id and then by a hash of the text, of every near-duplicate group.
    Only texts of rows that are repeated as they are get shuffled."""
    _bound_batches(spark)
    surplus = stored(simhash.surplus_rows(docs))

    def joined(rows: DataFrame, how: str) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(rows["surplus_id"]) & (F.xxhash64(docs["text"]) == rows["surplus_key"])
        return docs.join(broadcast_if_small(rows), same, how)

    kept, repeated = joined(surplus, "left_anti"), surplus.where("keeps_one")
    if repeated.isEmpty():
        return kept
    return kept.union(joined(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return _without(docs, decontaminate.contamination(
        docs, corpus_table(spark, sf_dir, "benchmark")).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials and random strings (but not digests) replaced by a
    mark and n_chars counted anew where that happened."""
    _bound_batches(spark)
    spans = secret_scan.without_digests(secret_scan.secret_spans(F.col("text"), secret_scan.load_ranks(spark)))
    found = docs.select(F.struct("*").alias("doc"), spans.alias("spans"))
    text = secret_scan.redact(F.col("doc.text"), F.col("spans"))
    n_chars = F.when(F.size("spans") > 0, F.length(text).cast("long"))
    new = {"text": text, "n_chars": F.coalesce(n_chars, F.col("doc.n_chars"))}
    return found.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their tokens, packed for training, and n_tokens; columns of these names
    are replaced. The tokens are decoded again, and a text that they do not give back is an error."""
    _bound_batches(spark)
    both = docs.withColumn("tokens", bpe.encode_and_decode(F.col("text"), bpe.load_tokenizer(spark)))
    whole = F.col("tokens.decoded") == F.coalesce("text", F.lit(""))
    lost = F.raise_error(F.concat(F.lit("Tokens do not give back the text of document "),
                                  F.coalesce(F.col("doc_id").cast("string"), F.lit("without an id"))))
    return both.withColumn("n_tokens", (F.octet_length("tokens.tokens") / 4).cast("long")).withColumn(
        "tokens", F.when(whole, F.col("tokens.tokens")).otherwise(lost))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the tokenized corpus."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    before = spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
