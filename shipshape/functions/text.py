"""Text normalisation for review messages, categories and cities.

Unicode normalisation is the one step Spark has no built-in for; it runs as an
Arrow-batched pandas UDF around ``unicodedata.normalize``. Everything else
(case, white space, accent stripping once decomposed, tokenising) is built-in
JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters, marks and digits of any script make up a word.
NON_WORD = r"[^\p{L}\p{M}\p{N}]+"
WHITESPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalizer(form: str):
    @F.pandas_udf(T.StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize(form, t) if isinstance(t, str) else t)

    return normalize


_NFC = _normalizer("NFC")
_NFD = _normalizer("NFD")


def nfc(c: Column | str) -> Column:
    """Unicode canonical composition (NFC)."""
    return _NFC(_col(c))


def nfd(c: Column | str) -> Column:
    """Unicode canonical decomposition (NFD)."""
    return _NFD(_col(c))


def squeeze_whitespace(c: Column | str) -> Column:
    """Every run of white space becomes one blank; blanks at both ends go."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_message(c: Column | str) -> Column:
    """NFC, white space squeezed and trimmed; null when nothing or only the
    word NULL (any case) is left."""
    cleaned = squeeze_whitespace(nfc(c))
    return F.when((cleaned != "") & (F.upper(cleaned) != "NULL"), cleaned)


def words(c: Column | str) -> Column:
    """NFC, lower-cased, split into maximal runs of letters, marks and digits."""
    return F.filter(F.split(F.lower(nfc(c)), NON_WORD), lambda w: w != "")


def normal_category(c: Column | str) -> Column:
    """Trimmed, lower-cased, each run of blanks or underscores made one underscore."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"[\s_]+", "_")


def normal_city(c: Column | str) -> Column:
    """Decomposed with combining marks removed, lower-cased, trimmed, inner
    white space runs made one blank."""
    stripped = F.regexp_replace(nfd(c), r"\p{M}+", "")
    return squeeze_whitespace(F.lower(stripped))
