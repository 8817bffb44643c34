"""Dated per-shop snapshots of the current extracts.

Each snapshot stamps the extract with a period date (validated before
anything runs), derives per-shop metrics and is meant to be appended to a
history table partitioned by that date.  The completion and liaison
snapshots are narrow (filter + projection, no shuffle); the reply snapshot is
one partial aggregation and one shuffle on the shop id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_period, period_literal
from vitrine.functions.flags import (LINK_INDICATORS, TOTAL_PAGE_INDICATORS,
                                     presence_flags, presence_indicators)
from vitrine.functions.numbers import (horizontal_sum, percent, round2, stable_mean,
                                       truncate_to_long)
from vitrine.sources.tables import read_table

DEFAULT_PERIOD = "1-3-2026"


def stamp_date(df: DataFrame, period: str, column: str = "date") -> DataFrame:
    """Add or overwrite a constant date column parsed from day-month-year text."""
    return df.withColumn(column, period_literal(period))


def completion_snapshot(listing: DataFrame, period: str) -> DataFrame:
    """Per listing row with a shop id: period, identity, completion rate and 26 flags.

    The completion rate is truncated toward zero (NaN becomes null).  Flags
    are true when the source field is not null; empty text and 0 count as
    filled in.  Repeated rows stay repeated.
    """
    return (stamp_date(listing, period)
            .where(F.col("shop_id").isNotNull())
            .select(F.col("date").alias("period"), "shop_id", "shop_label",
                    "franchise_label", "shop_status",
                    truncate_to_long("completion_rate").alias("completion_rate"),
                    *presence_flags()))


def latest_attributes(df: DataFrame, key: str, attrs: list[str], order_col: str | None,
                       measures: dict) -> DataFrame:
    """Aggregate ``measures`` per key and carry one whole row of ``attrs``.

    Rows are first counted per key and attribute combination (a hash
    aggregation with map-side combine, so a hot key costs nothing extra);
    one combination per key is then chosen among those few rows: the most
    recently loaded one when ``order_col`` is given, else the smallest.
    """
    partial_aggs = [agg.alias(name) for name, (agg, _) in measures.items()]
    if order_col:
        partial_aggs.append(F.max(order_col).alias("_last_seen"))
    per_combo = df.groupBy(key, *attrs).agg(*partial_aggs)
    pick = F.struct(*(["_last_seen"] if order_col else []), *attrs)
    final_aggs = [merge(F.col(name)).alias(name) for name, (_, merge) in measures.items()]
    chosen = F.max(pick) if order_col else F.min(pick)
    out = per_combo.groupBy(key).agg(chosen.alias("_attrs"), *final_aggs)
    return out.select(key, *[F.col(f"_attrs.{a}").alias(a) for a in attrs], *measures.keys())


def review_reply_snapshot(reviews: DataFrame, period: str) -> DataFrame:
    """Per shop: total reviews, answered reviews and reply rate, labelled with a period.

    All rows count (repeats included); a reply that is empty or blank is an
    answer.  Null shop ids form one group.  Shop attributes come together
    from one row of the shop, the most recently loaded one; of several loaded
    at once, that of the greatest review id.
    """
    period_date = parse_period(period)
    order_col = None
    if "ingested_at" in reviews.columns:
        # Both in one number, as a hash aggregation keeps no maximum of pairs.
        loaded = F.unix_micros("ingested_at").cast("decimal(18,0)") * F.expr("10000000000000000000BD")
        order_col = "_loaded"
        reviews = reviews.withColumn(order_col, loaded + F.coalesce("review_id", F.lit(0)))
    measures = {
        "total_reviews": (F.count(F.lit(1)), F.sum),
        "answered_reviews": (F.count("review_reply"), F.sum),
    }
    out = latest_attributes(reviews, "erp_shop_id",
                             ["shop_label", "franchise_label", "shop_status"],
                             order_col, measures)
    return out.select(
        "erp_shop_id", F.lit(period_date).alias("date"), "shop_label", "franchise_label",
        "shop_status", "total_reviews", "answered_reviews",
        round2(percent("answered_reviews", "total_reviews")).alias("response_rate"))


def liaisons_snapshot(liaisons: DataFrame, period: str,
                      counted: list[str] = TOTAL_PAGE_INDICATORS) -> DataFrame:
    """Per liaison row with a franchise: 0/1 linked-page indicators and their count.

    ``total_page`` adds the indicators in ``counted`` (by default all but the
    Google profile page, so it runs from 0 to 4).
    """
    return (stamp_date(liaisons, period)
            .where(F.col("franchise_id").isNotNull())
            .select("date", "erp_shop_id", "shop_label", "franchise_id",
                    F.col("statut_du_shop").alias("shop_status"),
                    *presence_indicators(LINK_INDICATORS))
            .withColumn("total_page", horizontal_sum(*counted)))


def custom_snapshot(extract: DataFrame, period: str,
                    fn: Callable[[DataFrame, str], DataFrame] | None) -> DataFrame:
    """Apply a caller's ``(table, period) -> table`` function after validating the period."""
    if fn is None:
        raise ValueError("custom_snapshot needs a function of (table, period)")
    parse_period(period)
    return extract.transform(fn, period)


def franchise_completion_summary(listing: DataFrame, period: str) -> DataFrame:
    """Example snapshot function: per franchise, shops, mean completion and contact coverage."""
    snap = completion_snapshot(listing, period)
    return (snap.groupBy("period", "franchise_label")
            .agg(F.count(F.lit(1)).alias("shops"),
                 round2(stable_mean("completion_rate")).alias("avg_completion_rate"),
                 F.count_if(F.col("has_phone")).alias("with_phone"),
                 F.count_if(F.col("has_email")).alias("with_email"),
                 F.count_if(F.col("has_website_url")).alias("with_website")))


def run_stamp_date(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Liaison extract ids stamped with the parsed period."""
    return stamp_date(read_table(spark, base_dir, "liaison_extract"), period).select(
        "erp_shop_id", "franchise_id", "date")


def run_completion_snapshot(spark: SparkSession, base_dir: str,
                            period: str = DEFAULT_PERIOD) -> DataFrame:
    return completion_snapshot(read_table(spark, base_dir, "listing_extract"), period)


def run_review_reply_snapshot(spark: SparkSession, base_dir: str,
                              period: str = DEFAULT_PERIOD) -> DataFrame:
    return review_reply_snapshot(read_table(spark, base_dir, "review_extract"), period)


def run_liaisons_snapshot(spark: SparkSession, base_dir: str,
                          period: str = DEFAULT_PERIOD) -> DataFrame:
    return liaisons_snapshot(read_table(spark, base_dir, "liaison_extract"), period)


def run_custom_snapshot(spark: SparkSession, base_dir: str,
                        period: str = DEFAULT_PERIOD) -> DataFrame:
    return custom_snapshot(read_table(spark, base_dir, "listing_extract"), period,
                           franchise_completion_summary)
