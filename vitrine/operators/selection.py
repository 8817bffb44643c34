"""Exact order statistics per group without gathering a group in one task.

The wanted value is found digit by digit, from the highest on.  Each round counts the
group's remaining values by their next digit (a partial aggregation, so a group with a
large share of all rows is combined where its rows lie) and keeps the digit that holds the
wanted rank.  The number of rounds depends on the width of the numbers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.lineage import materialized

DIGIT_BITS = 13
ROUNDS = 5  # 65 bits cover every non-negative BIGINT


def lower_median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group, the ``ceil(n/2)``-th smallest of n values, as ``value``.

    Values are whole numbers from 0; nulls are left out, and a group of nulls isn't
    listed.  A null group key is a group of its own.  ``df`` is read once per round, so
    pass a materialised frame.
    """
    values = df.where(F.col(value_col).isNotNull()).select(
        F.struct(*group_cols).alias("_group"), F.col(value_col).cast("bigint").alias("_value"))
    state = values.groupBy("_group").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(2)).alias("_rank")).withColumn("_high", F.lit(0).cast("bigint"))
    so_far = Window.partitionBy("_group").orderBy("_digits")
    for step in reversed(range(ROUNDS)):
        digits = F.shiftright("_value", step * DIGIT_BITS)
        counts = (values.withColumn("_digits", digits).join(state, "_group")
                  .where(F.shiftright("_digits", DIGIT_BITS) == F.col("_high"))
                  .groupBy("_group", "_rank", "_digits").agg(F.count(F.lit(1)).alias("_count"))
                  .withColumn("_upto", F.sum("_count").over(so_far)))
        state = materialized(
            counts.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_count") < F.col("_rank")))
            .select("_group", (F.col("_rank") - F.col("_upto") + F.col("_count")).alias("_rank"),
                    F.col("_digits").alias("_high")))
    return state.select(*[F.col(f"_group.{c}").alias(c) for c in group_cols], F.col("_high").alias("value"))
