"""Corpus jobs: each applies one operator to a whole table of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import (bpe, decontaminate, langid, secret_scan, simhash, substrings, suffix_array, topk, toxicity,
                           urls, whitening)
from shipshape.llm.frames import corpus_table


def _share(doc_id: str, parts: int) -> Column:
    """A fixed random part (0 to parts - 1) of the documents."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that lie in passages of benchmark items."""
    found = decontaminate.contamination(corpus_table(spark, root, "documents"),
                                        corpus_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels; the
    held-out third measures accuracy."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.coalesce(_share("doc_id", 3) == 1, F.lit(False))
    model = langid.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), langid.predict(F.col("text"), model).alias("found")
                       ).select("doc_id", "held_out", "found.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random strings in every document, as spans."""
    spans = secret_scan.secret_spans(F.col("text"), secret_scan.load_ranks(spark))
    found = corpus_table(spark, root, "documents").select("doc_id", spans.alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(array: Column) -> Column:
        return F.array_join(F.transform(
            array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for each of the query vectors,
    those whose id is divisible by 20."""
    vectors = topk.scaled_vectors(corpus_table(spark, root, "embeddings"))
    return topk.top_products(vectors.where("vec_id % 20 = 0"), vectors)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding, in steps of 1/256, along the four leading components, with its
    squared distance from the mean times n squared."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("long"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = corpus_table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    model = whitening.fit(vectors.select("vector"))
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums]).cast("array<long>")
    away = F.zip_with("vector", sums, lambda x, s: x * model.n - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, a: total + a * a)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    rows = vectors.select("vec_id", deviation.alias("deviation"),
                          F.posexplode(whitening.whitened(F.col("vector"), model)).alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       "deviation", "whitened", F.get(explained, "at").alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text
    decoded from them."""
    tokenizer = bpe.load_tokenizer(spark)
    both = corpus_table(spark, root, "documents").select(
        "doc_id", bpe.encode_and_decode(F.col("text"), tokenizer).alias("both"))
    return both.select("doc_id", (F.octet_length("both.tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("both.tokens", 256).alias("ids_sha256"),
                       F.sha2("both.decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(corpus_table(spark, root, "documents"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that repeat in the corpus."""
    kept = substrings.drop_repeated_passages(corpus_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_byte_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the strings of 400 bytes that repeat in the corpus."""
    kept = suffix_array.drop_repeated_bytes(corpus_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.rule_table(spark, urls.EXAMPLE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    held_out = F.coalesce(_share("doc_id", 5) == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    score = toxicity.toxicity_score(F.col("text"), model)
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
