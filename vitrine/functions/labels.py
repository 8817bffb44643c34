"""Label matching without regard to case or accents.

Source systems spell franchise labels and media names in several ways
(``Nidora2025``, ``nidora2025``, decomposed accents).  Matching uses Spark's
ICU collation ``UNICODE_CI_AI``: equal ignoring case and accents, while white
space still counts.  The same collated value serves as a join and grouping
key, so one plan can report every franchise at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def label_key(col: Column | str) -> Column:
    """A collated key: equal for labels that differ only in case or accents."""
    return F.collate(F.col(col) if isinstance(col, str) else col, CASE_ACCENT_INSENSITIVE)


def label_matches(col: Column | str, value: str) -> Column:
    """True when the column equals ``value`` ignoring case and accents."""
    return label_key(col) == F.lit(value)


def with_label(df: DataFrame, col: str, value: str) -> DataFrame:
    """The rows whose label equals ``value`` ignoring case and accents.

    The spellings in use are looked up first, in a pass over that one column, and the rows are
    then filtered by plain text, which Parquet scans can skip row groups by.  Only spellings
    of one name come to the driver.
    """
    spellings = df.where(label_matches(col, value)).select(col).distinct().collect()
    return df.where(F.col(col).isin([row[0] for row in spellings]))
