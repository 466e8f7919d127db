"""Text helpers: request URLs, secret redaction, question folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.columns import col, strip_ws

DEFAULT_BASE_URL = "http://api.wx-feed.test"


def form_encode(c: str | Column) -> Column:
    """Form-encode text: space to ``+``; letters, digits and ``-_.~`` kept; every
    other character as the upper-case %XX codes of its UTF-8 bytes.

    ``url_encode`` keeps ``*`` and encodes ``~``, so those two are swapped back.
    """
    return F.replace(F.replace(F.url_encode(col(c)), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))


def request_url(q: Column, base: str = DEFAULT_BASE_URL) -> Column:
    """The current-conditions URL for an encoded place query, without the key."""
    return F.concat(F.lit(base.rstrip("/") + "/v1/current.json?q="), q, F.lit("&aqi=yes"))


# A `key=` query parameter and its value, up to the next &, white space, quote or ).
KEY_PARAM = r"""([?&]key=)[^&\s"')]*"""


def redact_keys(c: str | Column) -> Column:
    """Replace the value of every ``key=`` query parameter with ``***``."""
    return F.regexp_replace(col(c), KEY_PARAM, "$1***")


def fold_text(s: str | None) -> str | None:
    """NFC, lower case by Unicode rules, trimmed, inner white space runs as one
    space; None when nothing is left."""
    if s is None:
        return None
    folded = " ".join(unicodedata.normalize("NFC", s).lower().split())
    return folded or None


@F.pandas_udf(T.StringType())
def fold(texts: pd.Series) -> pd.Series:
    """Arrow-batched :func:`fold_text`."""
    return texts.map(fold_text, na_action="ignore")


def nonblank(c: str | Column) -> Column:
    return col(c).isNotNull() & (strip_ws(c) != "")
