"""Review text and spelling clean-up of the category and city slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions import flags, text


def clean_messages(reviews: DataFrame) -> DataFrame:
    """Every review row with its message normalised for search."""
    return reviews.select("review_id", "order_id",
                          text.clean_message("review_comment_message").alias("clean_message"))


def term_frequencies(reviews: DataFrame, threshold: int = flags.SATISFIED_MIN_SCORE) -> DataFrame:
    """Occurrences of each word, and the reviews containing it, per satisfaction class.

    Each message's words are sorted once; a word's first position in the
    sorted list marks the review that contains it, so one explode and one
    aggregation give both counts.
    """
    rows = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    tokens = rows.select(flags.is_satisfied(threshold=threshold).alias("satisfied"),
                         F.array_sort(text.words("review_comment_message")).alias("terms"))
    exploded = tokens.select("satisfied", "terms", F.posexplode("terms").alias("pos", "term"))
    first = (F.col("pos") == 0) | (F.element_at("terms", F.col("pos")) != F.col("term"))
    return exploded.groupBy("satisfied", "term").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if(first).alias("n_reviews"))


def _variants(spellings: DataFrame, group: list[str], raw: str) -> DataFrame:
    """Keep groups with two or more distinct raw spellings (a window over the
    spellings of one normal form, a handful of rows)."""
    w = Window.partitionBy(*group)
    return spellings.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2).drop("_n")


def category_spelling_variants(products: DataFrame) -> DataFrame:
    """Category spellings that share a normal form, with their product counts."""
    per_raw = (products.where(F.col("product_category_name").isNotNull())
               .select(F.col("product_category_name").alias("raw_name"), "product_id").distinct()
               .groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_products")))
    named = per_raw.select(text.normal_category("raw_name").alias("normal_name"), "raw_name", "n_products")
    return _variants(named, ["normal_name"], "raw_name")


def city_spelling_variants(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customer and seller city spellings that match within a state once case,
    blanks and accents are ignored, with the ids using each spelling."""
    ids = (customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("raw_city"),
                            F.col("customer_id").alias("id"), F.lit("customer").alias("kind"))
           .unionByName(sellers.select(F.col("seller_state").alias("state"),
                                       F.col("seller_city").alias("raw_city"),
                                       F.col("seller_id").alias("id"), F.lit("seller").alias("kind")))
           .where(F.col("raw_city").isNotNull()).distinct())
    per_raw = ids.groupBy("state", "raw_city").agg(F.count(F.lit(1)).alias("n_ids"))
    named = per_raw.select("state", text.normal_city("raw_city").alias("normal_city"), "raw_city", "n_ids")
    return _variants(named, ["state", "normal_city"], "raw_city")
