"""Folding of street names for variant detection."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_text(value: str | None) -> str | None:
    """NFC-normalise, trim, collapse inner white space to one space, lower-case."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


@F.pandas_udf(StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold_name(col: Column | str) -> Column:
    """Folded form of a name: case, spacing and Unicode form never change it.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct values only.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold_series(c)
