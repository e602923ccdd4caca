"""Text normalisation for spotting changes that are only cosmetic."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalisation; Arrow-batched per value.
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string column."""
    return _nfc(c)


def fold(c: Column) -> Column:
    """Normalised for comparison: NFC, lower case, leading and trailing
    spaces removed."""
    return F.trim(F.lower(nfc(c)))
