"""CSV exports that read back to the same rows.

Text containing the separator, a quote or a line break is quoted with inner
quotes doubled; leading and trailing spaces are kept; null is an empty
field and empty text is a quoted empty field, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              order_by: list[str] | None = None, overwrite: bool = True) -> None:
    """Export ``df`` to the folder ``path``, replacing an earlier export.

    ``single_file`` writes one part file (for small report tables only; the
    detail export stays parallel).  ``order_by`` sorts the rows first.
    With ``overwrite=False`` an existing folder is an error instead.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite" if overwrite else "errorifexists").options(**CSV_OPTIONS).csv(path)


# Spark's reader turns a quoted empty field into the null value; reading it
# as this marker first keeps empty text and null apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with declared types (empty text stays empty, null stays null)."""
    read_opts = dict(CSV_OPTIONS)
    read_opts["emptyValue"] = _EMPTY_MARK
    df = (spark.read.schema(schema).options(**read_opts).option("multiLine", "true")
          .option("mode", "FAILFAST").csv(path))
    fixed = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
             .alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
             for f in df.schema.fields]
    return df.select(*fixed)
