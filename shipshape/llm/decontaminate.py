"""Benchmark decontamination with a positional inverted index.

The index holds postings (term, document, position) of the corpus. A test phrase is
looked up from its rarest terms: the lists of the two rarest, each shifted by the
term's offset in the phrase, are intersected, and the few starts that remain are
confirmed against the document's words. Everything is built from column expressions
and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.frames import broadcast_if_small, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What separates words once A-Z are in lower case: ASCII other than 0-9 and a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words of a text; a null text has none."""
    # lower() is much faster than translate() and the same where all is ASCII.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN), "")


def phrases(items: DataFrame, length: int = 10) -> DataFrame:
    """phrase (array of words) and item_id of every run of ``length`` words of
    ``items`` (item_id, text). A shorter text is one phrase, one without words none."""
    own = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return own.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, length))).alias("phrase"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Term, doc_id and position (from 0) of all occurrences of ``terms`` (column
    term, distinct) in ``docs``."""
    return (docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
            .join(broadcast_if_small(terms), "term"))


def phrase_matches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, start and phrase of every exact occurrence of ``wanted`` (column
    phrase, distinct arrays of words) in ``docs``."""
    wanted = stored(wanted)
    terms = stored(wanted.select(F.explode("phrase").alias("term")).distinct())
    counts = postings(docs, terms).groupBy("term").agg(F.count("*").alias("n"))
    # The rarest two places of each phrase; a term the corpus lacks rules it out.
    places = wanted.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term")
    ranked = (places.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("by"))
              .where(F.size("by") == F.size("phrase"))
              .select("phrase", F.xxhash64("phrase").alias("phrase_id"), F.col("by")[0].alias("rare"),
                      F.get("by", F.lit(1)).alias("next")))
    ranked = stored(ranked)
    anchors = ranked.select(F.explode(F.array("rare.term", "next.term")).alias("term")).dropna().distinct()
    index = stored(postings(docs, stored(anchors)))

    def starts(place: str) -> DataFrame:
        lists = ranked.select("phrase_id", F.col(place)["term"].alias("term"), F.col(place)["offset"].alias("offset"))
        return (index.join(broadcast_if_small(lists.dropna()), "term")
                .select("phrase_id", "doc_id", (F.col("position") - F.col("offset")).alias("start")))

    single = ranked.where("next is null").select("phrase_id")
    found = (starts("rare").join(starts("next"), ["phrase_id", "doc_id", "start"], "left_semi")
             .unionByName(starts("rare").join(broadcast_if_small(single), "phrase_id", "left_semi")))
    asked = stored(found.where("start >= 0").join(
        broadcast_if_small(ranked.select("phrase_id", "phrase")), "phrase_id")
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "phrase")).alias("asked")))
    # Only texts with a candidate go on, found by their ids where those are few.
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(asked.select("doc_id")), "doc_id", "left_semi")
    # The words reach the lambda as an argument; from outside they would be split anew for
    # every candidate.
    judged = F.zip_with("asked", F.array_repeat(words(F.col("text")), F.size("asked")),
                        lambda a, own: F.struct(a["start"].alias("start"), a["phrase"].alias("phrase"), (
                            F.slice(own, a["start"] + 1, F.size(a["phrase"])) == a["phrase"]).alias("exact")))
    return (texts.join(asked, "doc_id").select("doc_id", F.inline(judged))
            .where("exact").drop("exact"))


def proximity_matches(docs: DataFrame, pairs: DataFrame, within: int = 5) -> DataFrame:
    """doc_id, first and second of each of ``pairs`` (first, second: two unlike
    words) that stand at most ``within`` words apart somewhere in a document."""
    pairs = stored(pairs.select("first", "second").where("first <> second").distinct())
    sides = pairs.select("first", "second", F.explode(F.array("first", "second")).alias("term"))
    terms = stored(sides.select("term").distinct())
    placed = postings(docs, terms).join(broadcast_if_small(sides), "term")
    before = Window.partitionBy("first", "second", "doc_id").orderBy("position")
    return (placed.withColumns({"last_term": F.lag("term").over(before),
                                "last": F.lag("position").over(before)})
            .where((F.col("term") != F.col("last_term")) & (F.col("position") - F.col("last") <= within))
            .select("doc_id", "first", "second").distinct())


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items, and which.

    Returns doc_id, n_words, n_hit (words inside an occurrence of ``length``
    consecutive item words), n_items, items (sorted as strings) and contaminated for
    every row of ``docs``. Null texts have no words. Items with a null id mark words
    but are not counted; repeated items count once. A doc_id that repeats is one
    document with the words of all its rows matched row by row.
    """
    named = stored(phrases(items, length).distinct())
    matches = stored(phrase_matches(docs, named.select("phrase").distinct())
                     .select("doc_id", "start", (F.col("start") + F.size("phrase")).alias("end"), "phrase"))
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.max("end").over(before), F.lit(0))
    hits = (matches.select("doc_id", "start", "end").distinct()
            .withColumn("new", F.greatest(F.col("end") - F.greatest("start", done), F.lit(0)))
            .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    items_of = (matches.select("doc_id", "phrase").distinct().join(broadcast_if_small(named), "phrase")
                .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return (docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
            .join(hits.join(items_of, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.size(items_found).cast("long").alias("n_items"), items_found.alias("items"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))
