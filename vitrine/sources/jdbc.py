"""Relational sources over JDBC, read in parallel by executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    fetch_size: int = 10000, custom_schema: str | None = None) -> DataFrame:
    """Run ``query`` on the database and return its result as a partitioned table.

    The query is wrapped as a derived table so that ``partition_column``
    can split it into ``num_partitions`` ranges read concurrently.  Filters
    and column selections applied later are pushed into the generated SQL.
    ``custom_schema`` (e.g. ``"zip_code STRING"``) forces column types, so
    postal codes stay text and flags stay integers.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS q").option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    custom_schema: str | None = None) -> DataFrame:
    """Read a whole table (e.g. a stored snapshot history)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    return reader.load()
