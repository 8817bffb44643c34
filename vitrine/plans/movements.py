"""How a franchise's active shops changed from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.functions.zones import ACTIVE
from vitrine.sources.tables import read_table

EVENTS = ["opening", "joined", "resumed", "stopped", "missing", "closing"]


def monthly_states(completion: DataFrame) -> DataFrame:
    """Per franchise label, shop and month: whether the shop is active at its latest period there."""
    active = (F.col("shop_status") == F.lit(ACTIVE)).cast("int")
    latest = F.max(F.unix_date("period") * 2 + active)  # the latest period, and active if one row is
    return (completion.where(F.col("shop_status").isNotNull())
            .groupBy("franchise_label", "shop_id", month_start("period").alias("month"))
            .agg((latest % 2 == 1).alias("active")))


def active_shop_movements(completion: DataFrame) -> DataFrame:
    """Per franchise label and month, the shops that joined, resumed, stopped or went missing.

    Only changes are counted: a shop tells what happened in its own months and in the month
    after each, and months without any news follow from the dates around them.  So the work
    grows with the stored rows, not with shops times months.  A null label is a franchise too.
    """
    shop = Window.partitionBy("franchise_label", "shop_id").orderBy("month")
    before, after = F.add_months("month", -1), F.add_months("month", 1)
    was_active = F.coalesce((F.lag("month").over(shop) == before) & F.lag("active").over(shop), F.lit(False))
    goes_on = F.coalesce(F.lead("month").over(shop) == after, F.lit(False))
    states = (monthly_states(completion)
              .select("*", was_active.alias("was_active"), goes_on.alias("goes_on"), F.lag("month").over(shop).alias("known")))
    active, starts = F.col("active"), F.col("active") & ~F.col("was_active")
    counts = states.groupBy("franchise_label", "month").agg(
        F.count_if(active).alias("closing"), F.count_if(starts & F.col("known").isNull()).alias("joined"),
        F.count_if(starts & F.col("known").isNotNull()).alias("resumed"),
        F.count_if(~active & F.col("was_active")).alias("stopped"), F.count_if(active & ~F.col("goes_on")).alias("lost"))

    def news(month, has_rows: bool, **values) -> F.Column:
        zero = F.lit(0).cast("bigint")
        return F.struct(F.lit(has_rows).alias("has_rows"), month.alias("month"),
                        *[values.get(name, zero).alias(name) for name in EVENTS])

    told = F.array(news(F.col("month"), True, **{c: F.col(c) for c in ("closing", "joined", "resumed", "stopped")}),
                   news(after, False, opening=F.col("closing"), missing=F.col("lost")))
    months = (counts.select("franchise_label", F.inline(told)).groupBy("franchise_label", "month")
              .agg(F.max("has_rows").alias("has_rows"), *[F.sum(name).alias(name) for name in EVENTS]))
    following = F.lead("month").over(Window.partitionBy("franchise_label").orderBy("month"))
    # The month after the last one with rows is no longer the franchise's.  Elsewhere, the
    # months up to the next one with news have none.
    filled = (months.withColumn("following", following).where("has_rows or following is not null")
              .withColumn("each", F.explode(F.sequence("month", F.coalesce(F.add_months("following", -1), "month"),
                                                       F.expr("interval 1 month")))))
    return filled.select("franchise_label", F.col("each").alias("month"), *[
        F.when(F.col("each") == F.col("month"), F.col(name)).otherwise(0).alias(name) for name in EVENTS])


def run_active_shop_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_shop_movements(read_table(spark, base_dir, "completion_history"))
