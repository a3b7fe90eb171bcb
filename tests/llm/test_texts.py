"""Tokens, secrets, languages and toxicity of single texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_rows import documents
from shipshape.llm import bpe, langid, secret_scan, toxicity


def test_tokens_equal_the_tokenizer_library(spark):
    draw = random.Random(4)
    letters = "aab the and ing'sll  \n\t0123.,!äéß中😀<|endoftext|> \u0085\x1c-=²ª"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(40))) for _ in range(3000)]
    texts += ["", "a" * 3000, " " * 300 + "x", "<|endoftext|>x<|endoftext|><|endoftext|>", "x" + "́" * 9]
    library = Tokenizer.from_file(bpe.tokenizer_file())
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    tokenizer = bpe.load_tokenizer(spark)
    rows = documents(spark, [*enumerate(texts), (None, None)]).withColumn("tokens", bpe.encode_text(F.col("text"), tokenizer))
    for row in rows.withColumn("decoded", bpe.decode_tokens(F.col("tokens"), tokenizer)).collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == want.get(row.doc_id, [])
        assert row.decoded == (row.text or "")


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    key, random_string = "AKIA" + "QWERTZ0123456789", "q9Xv7Lr2Tz8Kp4Wn6Yb3Hd5"
    texts = {1: f"API_KEY = 'abcdef1' é {key}.", 2: "Token: abc; secret=", 3: f"use {random_string} now",
             4: "md5 " + "0123456789abcdef" * 2, 5: None, 6: "internationalization-2024-conference", 7: "to\u212aen=abcdefgh"}
    found = documents(spark, texts).withColumn("found", secret_scan.secret_spans(F.col("text"), secret_scan.load_ranks(spark)))
    rows = {r.doc_id: r for r in found.withColumn("clean", secret_scan.redact(F.col("text"), F.col("found"))).collect()}
    kinds = {i: [s.kind for s in r.found] for i, r in rows.items()}
    assert kinds == {1: ["assign", "access"], 2: [], 3: ["random"], 4: ["hex"], 5: [], 6: [], 7: []}
    assert rows[1].clean == "[SECRET]' é [SECRET]." and rows[3].clean == "use [SECRET] now"
    assert rows[2].clean == texts[2] and rows[5].clean is None


def test_random_strings_are_found_without_digits_and_when_short(spark):
    # Made-up keys.
    keys = ["qXvLrTzKpWnYbHdMgJcF", "wqzkxvjhtpbnrgdmfclsyxqk", "q9Xv7Lr2Tz8K", "hTqZxWvKpLrB"]
    clean = ["internationalization-conference", "HAVE_ERRNO_H and HAVE_SYS_SENDFILE_H", "getElementsByClassName",
             "Donaudampfschifffahrtsgesellschaft", "src/main/java/org/example", "20240115T103000Z", "python3-dateutil"]
    found = documents(spark, [*enumerate([f"use {key} now" for key in keys] + clean)]).select(
        "doc_id", "text", secret_scan.secret_spans(F.col("text"), secret_scan.load_ranks(spark)).alias("found"))
    spans = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.found] for r in found.collect()}
    assert spans == {i: [("random", keys[i])] if i < len(keys) else [] for i in range(len(keys) + len(clean))}


def test_random_strings_beside_a_pattern_are_found(spark):
    # Made-up keys.
    access, key = "AKIA" + "QWERTZ0123456789", "k3Jd9/sLq2Vx7+Bn5Tz8Wm4Rf6Yp1Hc0Gg2Qa7Xe"
    texts = {1: f"{access}/{key} and {access}", 2: f"{key}/token=abcdef1 end", 3: f"{key}_{access}/{key}",
             4: f"report/{access}/summary"}
    found = documents(spark, texts).withColumn("found", secret_scan.secret_spans(F.col("text"), secret_scan.load_ranks(spark)))
    rows = {r.doc_id: r for r in found.withColumn("clean", secret_scan.redact(F.col("text"), F.col("found"))).collect()}
    assert {i: [s.kind for s in r.found] for i, r in rows.items()} == {
        1: ["access", "random", "access"], 2: ["random", "assign"], 3: ["random", "access", "random"], 4: ["access"]}
    assert rows[1].clean == "[SECRET][SECRET] and [SECRET]" and rows[2].clean == "[SECRET][SECRET] end"
    assert rows[4].clean == "report/[SECRET]/summary"


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    stems = {"en": ["the", "thing", "with", "having"], "de": ["der", "schön", "nicht", "keit"], "fr": ["été", "que", "eaux", "dans"]}
    make = lambda lang, n: " ".join(draw.choice(stems[lang]) + draw.choice(stems[lang]) for _ in range(n))
    rows = [(make(lang, draw.randrange(1, 40)), lang) for lang in stems for _ in range(60)]
    frame = lambda part: spark.createDataFrame(part, "text string, lang string")
    model = langid.train(frame([*rows[::2], (None, "en"), ("the", None), ("12", "de")]))
    odd = [(None, "und"), ("", "und"), ("12 ..", "und")]
    got = frame(rows[1::2] + odd).select("lang", langid.predict(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in got]) > 0.95
    assert all(0 <= r.p.score <= 1 for r in got) and all(r.p.lang_pred == "und" for r in got[-3:])
    nothing = langid.train(frame(rows).limit(0))
    assert {r.p.lang_pred for r in frame(rows[:5]).select(langid.predict(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_exactly_the_near_terms():
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.randrange(1, 8)))
    terms = {word() for _ in range(12)}
    trie = toxicity.build_trie(terms)
    for _ in range(1500):
        own = word()
        for edits in (0, 1, 2):
            assert toxicity.misspelled(own, trie, edits) == any(_distance(own, t) <= edits for t in terms)


def test_toxicity_of_held_out_texts(spark):
    # Made-up abuse: nonsense insults among neutral words.
    draw = random.Random(8)
    insults = ["grumblefink", "snorkwit", "blathernob"]
    def make(toxic):
        own = [draw.choice("alpha beta gamma delta epsilon zeta theta kappa sigma omega".split()) for _ in range(30)]
        for insult in draw.sample(insults, 2) if toxic else []:
            own.insert(draw.randrange(30), insult)
        return " ".join(own)
    rows = [(i, make(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels)
    odd = [(500, None), (501, ""), (502, "alpha grumblefimk beta snorkwit gamma")]
    scores = {r.doc_id: r.s for r in documents(spark, rows + odd).select(
        "doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[500] == scores[501] < 0.5 <= scores[502]
    blank = toxicity.train(documents(spark, rows), labels.limit(0))
    assert {r.s for r in documents(spark, rows[:3]).select(toxicity.toxicity_score(F.col("text"), blank).alias("s")).collect()} == {0.0}


def test_few_labels_teach_terms_too(spark):
    # Made-up abuse: each nonsense insult is in three or four of ten toxic texts.
    draw = random.Random(10)
    insults = ["grumblefink", "snorkwit", "blathernob"]
    def make(i):
        own = [f"word{draw.randrange(300)}" for _ in range(30)]
        for at in range(3, 30, 6) if i < 10 else []:
            own[at] = insults[i % 3]
        return " ".join(own)
    rows = [(i, make(i)) for i in range(70)]
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(70)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels)
    assert model.value.terms == set(insults)
    toxic = documents(spark, rows).where(toxicity.toxicity_score(F.col("text"), model) >= 0.5)
    assert {r.doc_id for r in toxic.collect()} == set(range(10))


def test_no_text_is_toxic_when_labels_fit_no_term(spark):
    rows = [(i, f"plain words number {i % 7}") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels)
    score = toxicity.toxicity_score(F.col("text"), model)
    assert documents(spark, [*rows, (99, None)]).where(score >= 0.5).count() == 0


def test_terms_stay_known_with_many_labels_of_which_some_are_wrong(spark):
    # Made-up abuse again. One toxic text also repeats a harmless word of its own all over.
    draw = random.Random(9)
    def make(i):
        own = [f"word{draw.randrange(1000)}" for _ in range(20)]
        if i % 2 == 0 or i % 80 == 1:
            own[draw.randrange(20)] = draw.choice(["grumblefink", "snorkwit"])
        return " ".join(own)
    rows = [(i, make(i)) for i in range(3000)]
    rows[0] = (0, " ".join(f"word{i} harmlessly" for i in range(1000)) + " snorkwit")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(3000)], "doc_id long, toxic int")
    assert toxicity.train(documents(spark, rows), labels).value.terms == {"grumblefink", "snorkwit"}
