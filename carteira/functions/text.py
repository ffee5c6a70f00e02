"""Company, class and sector texts in one uniform spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs of white space in the Unicode sense, no-break spaces included.
_SPACE_RUN = r"(?U)\s+"
_NOT_ASCII = r"[^\x00-\x7F]"


def compose(text: Column | str) -> Column:
    """The text in Unicode form NFC, so that an accent is part of its letter.

    Only texts with characters beyond ASCII reach Python, and each distinct one of a batch is composed once. The
    function travels to the executors by value and needs only pandas there.
    """
    text = F.col(text) if isinstance(text, str) else text

    def nfc(texts: pd.Series) -> pd.Series:
        return texts.map({t: unicodedata.normalize("NFC", t) for t in texts.dropna().unique()}).astype(object)

    return F.coalesce(F.pandas_udf(nfc, T.StringType())(F.when(text.rlike(_NOT_ASCII), text)), text)


def tidy_text(text: Column | str) -> Column:
    """One space for each run of white space, none at the ends, Unicode form NFC; empty text is null."""
    spaced = F.trim(F.regexp_replace(text, _SPACE_RUN, " "))
    return F.nullif(compose(spaced), F.lit(""))
