"""JDBC history tables (for example a MySQL analytics database).

Each partition commits separately, so a failed append can leave part of a
period behind; prefer the Parquet history (``sinks.history``) where
restart safety matters, or replace the period with a DELETE before re-running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.sinks.history import _write_counted


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> int:
    """Append ``df`` to ``table``; return the number of rows written."""
    opts = {"batchsize": str(batch_size), **(properties or {})}
    return _write_counted(
        df, lambda d: d.write.mode("append").options(**opts).jdbc(url, table))


def create_jdbc_table(df: DataFrame, url: str, table: str, column_types: str | None = None,
                      properties: dict | None = None) -> int:
    """Create ``table`` from ``df``'s schema (failing if it exists) and fill it.

    ``column_types`` overrides database column types, e.g.
    ``"zip_code VARCHAR(10), shop_label VARCHAR(255)"``.
    """
    opts = dict(properties or {})
    if column_types:
        opts["createTableColumnTypes"] = column_types
    return _write_counted(
        df, lambda d: d.write.mode("errorifexists").options(**opts).jdbc(url, table))
