"""History tables: partitioned appends, period replacement and table creation.

History tables are Parquet folders partitioned by their date column, so a
report reading a few periods prunes the rest.  Row counts are taken with an
``Observation`` during the write itself, not by a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _write_counted(df: DataFrame, write) -> int:
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> int:
    """Append ``df`` to the table at ``path`` partitioned by ``partition_col``; return rows."""
    return _write_counted(
        df, lambda d: d.write.mode("append").partitionBy(partition_col).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_col: str, day=None) -> int:
    """Replace the partitions present in ``df`` and leave the others untouched.

    With ``day``, ``df`` holds rows of that date only, and the date's earlier rows go even
    if ``df`` is empty.  New files are staged before the swap, so a run that fails while
    computing leaves the previous partitions in place, and re-running gives one copy.
    """
    rows = _write_counted(
        df, lambda d: (d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                       .partitionBy(partition_col).parquet(path)))
    if not rows and day is not None:
        df.drop(partition_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={day}")
    return rows


def create_table(df: DataFrame, table_name: str, path: str | None = None,
                 partition_col: str | None = None,
                 bucket_by: tuple[list[str], int] | None = None) -> int:
    """Create catalog table ``table_name`` from ``df``'s schema and fill it.

    Fails, leaving the existing table unchanged, when the name is taken.
    With ``path`` the table's files live there (an external table).
    ``bucket_by=(["period", "shop_id"], 256)`` hash-buckets and sorts the
    files by those columns: histories bucketed alike on their (date, shop)
    columns join without a shuffle.
    """
    return _write_counted(
        df, lambda d: _writer_for(d, path, partition_col, bucket_by).saveAsTable(table_name))


def _writer_for(df: DataFrame, path: str | None, partition_col: str | None,
                bucket_by: tuple[list[str], int] | None = None):
    writer = df.write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    if bucket_by:
        columns, buckets = bucket_by
        writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
    return writer


def split_quarantine(checked: DataFrame, quarantine_path: str, load: str) -> DataFrame:
    """Write rows with a ``reason`` to a quarantine table; return the accepted rows.

    The table is partitioned by ``load``, a name of letters, digits, ``-`` and ``_``.
    Validating the same load again replaces its rejects.
    """
    rejected = checked.where(F.col("reason").isNotNull()).withColumn("load", F.lit(load))
    replace_partitions(rejected, quarantine_path, "load", load)
    return checked.where(F.col("reason").isNull()).drop("reason", "accepted")


def create_files(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new table folder (an existing folder is an error)."""
    return _write_counted(df, lambda d: d.write.mode("errorifexists").parquet(path))


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace the whole table at ``path`` (checkpoint first when ``df`` reads it)."""
    return _write_counted(df, lambda d: d.write.mode("overwrite").parquet(path))
