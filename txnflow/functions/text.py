"""Text helpers that Spark SQL lacks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(text: Column) -> Column:
    """Unicode NFC form, evaluated in Arrow batches (apply to distinct values only)."""
    return _nfc(text)


def sender_norm_key(text: Column) -> Column:
    """NFC form, trimmed of spaces, lower-cased."""
    return F.lower(F.trim(nfc(text)))
