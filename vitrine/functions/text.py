"""Text in its plainest form, for comparing what people typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _plain(text: str | None) -> str | None:
    if text is None:
        return None
    letters = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join(letters.lower().split()) or None


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Lower case, without accents, with single spaces inside and none outside; null if nothing is left."""
    return texts.map(_plain)
