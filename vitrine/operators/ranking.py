"""Ranking with ties: rank = 1 + number of rows with a strictly larger value.

Ranking every row of a large group with a window would sort the whole group in one
task (a franchise may hold a third of all shops).  ``rank_desc`` first counts rows
per (group, value); a window over the group's *distinct values* turns those
counts into ranks, and the ranks are joined back.  A window partition then
holds one row per distinct value, and reply rates with two decimals, say,
have at most 10 001 of them.  The input is used twice (counted, then joined
back), so it is materialised once on reliable storage first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.lineage import materialized


def value_ranks(df: DataFrame, partition_cols: list[str], value_col: str,
                name: str = "rank") -> DataFrame:
    """Per group and distinct value: its competition rank (descending) and row count."""
    counts = (df.groupBy(F.struct(*partition_cols).alias("_g"), value_col)
              .agg(F.count(F.lit(1)).alias("_c")))
    before = (Window.partitionBy("_g").orderBy(F.col(value_col).desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn(
        name, (F.lit(1) + F.coalesce(F.sum("_c").over(before), F.lit(0))).cast("long"))


def rank_desc(df: DataFrame, partition_cols: list[str], value_col: str,
              name: str = "rank") -> DataFrame:
    """Every row with its competition rank by descending value within its group."""
    df = materialized(df)
    ranks = value_ranks(df, partition_cols, value_col, name).select(
        F.struct("_g", value_col).alias("_gv"), name)
    keyed = df.withColumn("_gv", F.struct(F.struct(*partition_cols).alias("_g"),
                                          F.col(value_col)))
    return keyed.join(ranks, "_gv", "inner").drop("_gv")


def top_k_per_group(df: DataFrame, partition_cols: list[str], value_col: str, k: int,
                    name: str = "rank") -> DataFrame:
    """Rows whose competition rank within their group is at most ``k`` (ties kept).

    The filter follows the rank directly, so every task drops the rows beyond its own first
    ``k`` before the shuffle, and a large group doesn't meet in one task.
    """
    order = Window.partitionBy(*partition_cols).orderBy(F.col(value_col).desc())
    return (df.withColumn(name, F.rank().over(order)).where(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("long")))


def global_top_k(df: DataFrame, value_col: str, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` over the whole frame by a value that is never null, ties kept.

    Only the ``k`` largest distinct values and their row counts are ranked in one task; the
    ranks are then joined to the rows, however many share a value.
    """
    df = materialized(df)
    largest = (df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
               .orderBy(F.col(value_col).desc()).limit(k))
    before = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (largest.withColumn(name, F.lit(1) + F.coalesce(F.sum("_c").over(before), F.lit(0)))
             .where(F.col(name) <= k).select(value_col, F.col(name).cast("long").alias(name)))
    return df.join(F.broadcast(ranks), value_col)
