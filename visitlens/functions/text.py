"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F, types as T


def normalize_keyword_text(s: str | None) -> str | None:
    """NFKC, lower case, trimmed, runs of white space collapsed to one space."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@F.pandas_udf(T.StringType())
def normalize_keyword(texts: pd.Series) -> pd.Series:
    """Vectorised over an Arrow batch; meant for distinct texts (see keyword reports)."""
    return texts.map(normalize_keyword_text, na_action="ignore")
