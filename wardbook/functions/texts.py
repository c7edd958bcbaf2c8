"""Comparing texts that people typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_form(text: str) -> str:
    """The form in which case, Unicode composition and white space don't matter; accents do."""
    return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", text).split()).casefold())


def plain_text(value: Column) -> Column:
    """``plain_form`` of a column; null stays null. Spark has no built-in Unicode normalization."""

    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_form, na_action="ignore")

    return plain(value)
