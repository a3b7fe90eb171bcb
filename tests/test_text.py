"""Text helpers on hand-made strings (made up for the test)."""

from __future__ import annotations

from shipshape.functions import text

DECOMPOSED_E = "é"  # "e" followed by a combining acute accent


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.x for r in df.select(fn("s").alias("x")).collect()]


def test_clean_message(spark):
    got = _apply(spark, text.clean_message, [
        f"  caf{DECOMPOSED_E}\tmuito\r\n bom  ", "NULL", " null ", "", "   ", None, "ok 😊"])
    assert got == ["café muito bom", None, None, None, None, None, "ok 😊"]


def test_words(spark):
    got = _apply(spark, text.words, [f"Ótimo, CAF{DECOMPOSED_E}!! 10/10 😊", "---", None])
    assert got[0] == ["ótimo", "café", "10", "10"]
    assert got[1] == []


def test_normal_city_and_category(spark):
    cities = _apply(spark, text.normal_city, ["  São   Paulo ", "sao paulo", f"S{DECOMPOSED_E}o\tPaulo", None])
    assert cities[:2] == ["sao paulo", "sao paulo"] and cities[2] == "seo paulo" and cities[3] is None
    cats = _apply(spark, text.normal_category, [" Cama Mesa_Banho", "cama_mesa__banho", "CAMA MESA BANHO"])
    assert cats == ["cama_mesa_banho"] * 3
