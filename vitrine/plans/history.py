"""Analyses of the stored snapshot histories and of the daily rating feed.

Windows here are partitioned by a shop or a page and ordered by date, so a
window partition holds at most one row per stored period or day of one
entity: it cannot grow with the number of shops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.functions.numbers import percent, round2
from vitrine.functions.zones import zone_from_rank, zone_rank
from vitrine.operators.ranking import rank_desc
from vitrine.plans.report import DEFAULT_FRANCHISE, reputation_zones, shop_period_detail
from vitrine.schemas import BOOLEAN_FLAGS, COMPLETION_FLAGS, COPIED_INT_FLAGS
from vitrine.sources.tables import SourceTables, read_table


def completion_flag_coverage(history: DataFrame) -> DataFrame:
    """Per franchise label, period and profile field: rows, rows filled in, share.

    Counted in one aggregation per (label, period) with one conditional
    count per field, then unpivoted: the history is scanned once and never
    multiplied by the number of fields.
    """
    def filled(flag: str) -> F.Column:
        if flag in COPIED_INT_FLAGS:
            return F.count_if(F.col(flag).isNotNull() & (F.col(flag) != 0))
        return F.count_if(F.col(flag))

    wide = history.groupBy("franchise_label", "period").agg(
        F.count(F.lit(1)).alias("shops"), *[filled(f).alias(f) for f in COMPLETION_FLAGS])
    long = wide.select("franchise_label", "period", "shops", F.explode(F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled"))
          for f in COMPLETION_FLAGS])).alias("kv"))
    return long.select("franchise_label", "period", "kv.field", "shops", "kv.filled",
                       round2(percent("kv.filled", "shops")).alias("share"))


def _rate_per_shop_period(history: DataFrame) -> DataFrame:
    return (history.groupBy("shop_id", "period")
            .agg(F.max("completion_rate").alias("completion_rate")))


def completion_rate_change(history: DataFrame) -> DataFrame:
    """Per shop and period: completion rate, the previous snapshot's rate and the change."""
    w = Window.partitionBy("shop_id").orderBy("period")
    return (_rate_per_shop_period(history)
            .withColumn("previous_period", F.lag("period").over(w))
            .withColumn("previous_rate", F.lag("completion_rate").over(w))
            .withColumn("change", F.col("completion_rate") - F.col("previous_rate"))
            .select("shop_id", "period", "completion_rate", "previous_period", "previous_rate",
                    "change"))


def completion_field_changes(history: DataFrame) -> DataFrame:
    """Per shop and period: boolean profile fields gained and lost since the previous period."""
    flags = sorted(BOOLEAN_FLAGS)
    per = history.groupBy("shop_id", "period").agg(*[F.bool_or(f).alias(f) for f in flags])
    w = Window.partitionBy("shop_id").orderBy("period")
    prev = [F.lag(f).over(w).alias(f"_p_{f}") for f in flags]
    paired = per.select("shop_id", "period", F.lag("period").over(w).alias("previous_period"),
                        *flags, *prev).where(F.col("previous_period").isNotNull())

    def names(cond) -> F.Column:
        return F.filter(F.array(*[F.when(cond(f), F.lit(f)) for f in flags]),
                        lambda x: x.isNotNull())

    gained = names(lambda f: ~F.col(f"_p_{f}") & F.col(f))
    lost = names(lambda f: F.col(f"_p_{f}") & ~F.col(f))
    return (paired.select("shop_id", "period", "previous_period", gained.alias("gained"),
                          lost.alias("lost"))
            .where((F.size("gained") > 0) | (F.size("lost") > 0)))


def zone_transition_matrix(zones: DataFrame) -> DataFrame:
    """Shops moving from each zone to each zone between consecutive periods."""
    per = (zones.groupBy("shop_id", "period")
           .agg(F.min(zone_rank("color_category")).alias("_z")))
    w = Window.partitionBy("shop_id").orderBy("period")
    moves = (per.select(F.col("period").alias("from_period"),
                        F.lead("period").over(w).alias("to_period"),
                        zone_from_rank("_z").alias("from_zone"),
                        zone_from_rank(F.lead("_z").over(w)).alias("to_zone"))
             .where(F.col("to_period").isNotNull()))
    return moves.groupBy("from_period", "to_period", "from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("shops"))


def red_zone_streaks(zones: DataFrame, zone: str = "red") -> DataFrame:
    """Per shop: longest and current run of consecutive stored periods in ``zone``.

    A shop's zone in a period is its worst zone among that period's rows.
    Runs are found as islands: within a shop, periods in the zone that are
    consecutive share the difference between their position among all the
    shop's periods and their position among its in-zone periods.
    """
    per = (zones.groupBy("shop_id", "period")
           .agg(F.min(zone_rank("color_category")).alias("_z"))
           .withColumn("_in", zone_from_rank("_z") == F.lit(zone)))
    by_shop = Window.partitionBy("shop_id").orderBy("period")
    by_state = Window.partitionBy("shop_id", "_in").orderBy("period")
    islands = (per.withColumn("_island", F.row_number().over(by_shop)
                              - F.row_number().over(by_state))
               .withColumn("_last", F.max("period").over(Window.partitionBy("shop_id"))))
    runs = (islands.where("_in").groupBy("shop_id", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.max("period").alias("_end"),
                 F.first("_last").alias("_last")))
    shops = per.groupBy("shop_id").agg(F.max("period").alias("last_period"))
    streaks = (runs.groupBy("shop_id")
               .agg(F.max("_len").alias("longest_streak"),
                    F.max(F.when(F.col("_end") == F.col("_last"), F.col("_len")))
                    .alias("current_streak")))
    return (shops.join(streaks, "shop_id", "left")
            .select("shop_id", "last_period",
                    F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
                    F.coalesce("current_streak", F.lit(0)).cast("long").alias("current_streak")))


def reply_rate_ranking(history: DataFrame) -> DataFrame:
    """Rank of each shop's reply rate within its franchise label and snapshot date."""
    rows = history.where(F.col("erp_shop_id").isNotNull() & F.col("response_rate").isNotNull())
    per_label = (rows.groupBy("franchise_label", "date", "erp_shop_id")
                 .agg(F.max("response_rate").alias("_r")))
    # The shop-date's best rate over all its labels: a window over the few
    # label rows of one shop and date.
    best = F.max("_r").over(Window.partitionBy("erp_shop_id", "date"))
    ranked = rank_desc(per_label.withColumn("response_rate", best),
                       ["franchise_label", "date"], "response_rate")
    return ranked.select("franchise_label", "date", "erp_shop_id", "response_rate", "rank")


def history_duplicate_periods(history: DataFrame) -> DataFrame:
    """Shop-periods stored more than once: copies and distinct versions (nulls equal)."""
    versions = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("period", "shop_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") >= 2))


def history_dedup(history: DataFrame) -> DataFrame:
    """One reply-history row per (shop, date): most reviews, then answers, then rate."""
    w = Window.partitionBy(F.struct("erp_shop_id"), "date").orderBy(
        F.col("total_reviews").desc_nulls_last(), F.col("answered_reviews").desc_nulls_last(),
        F.col("response_rate").desc_nulls_last(), F.col("shop_label").desc_nulls_last(),
        F.col("franchise_label").desc_nulls_last(), F.col("shop_status").desc_nulls_last())
    return (history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def _canonical_shop_id(text_col: str) -> F.Column:
    """Shop id of an id text only when the text is exactly the decimal id ('42', not '042')."""
    parsed = F.col(text_col).try_cast("long")
    return F.when(parsed.cast("string") == F.col(text_col), parsed)


def rating_asof_period(history: DataFrame, ratings: DataFrame, medium: str = "gmb") -> DataFrame:
    """Each completion shop-period with the latest page rating on or before its date.

    An as-of join: ratings (reduced to the smallest per shop and day) and
    snapshot keys are put in one date-ordered stream per shop, and the last
    rating seen is carried forward to each snapshot row.
    """
    keys = history.select("shop_id", "period").distinct()
    daily = (ratings.where((F.col("media") == medium) & F.col("rating").isNotNull())
             .select(_canonical_shop_id("erp_shop_id").alias("shop_id"), "date", "rating")
             .where(F.col("shop_id").isNotNull())
             .groupBy("shop_id", "date").agg(F.min("rating").alias("rating")))
    events = (daily.select("shop_id", F.col("date").alias("at"), F.lit(0).alias("_kind"),
                           F.struct(F.col("date").alias("d"), F.col("rating").alias("r"))
                           .alias("_obs"))
              .unionByName(keys.select("shop_id", F.col("period").alias("at"),
                                       F.lit(1).alias("_kind"),
                                       F.lit(None).cast("struct<d:date,r:double>").alias("_obs"))))
    w = (Window.partitionBy("shop_id").orderBy("at", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = events.withColumn("_last", F.last("_obs", ignorenulls=True).over(w))
    return (carried.where(F.col("_kind") == 1)
            .select("shop_id", F.col("at").alias("period"),
                    F.col("_last.d").alias("rating_date"), F.col("_last.r").alias("rating"),
                    F.datediff(F.col("at"), F.col("_last.d")).alias("age_days")))


def _monthly_closing(ratings: DataFrame, keys: list[str]) -> DataFrame:
    daily = (ratings.where(F.col("rating").isNotNull())
             .groupBy(*keys, "date")
             .agg(F.min("rating").alias("_min"), F.max("rating").alias("_max"),
                  F.count(F.lit(1)).alias("_n")))
    return (daily.groupBy(*keys, month_start("date").alias("month"))
            .agg(F.min("_min").alias("min_rating"), F.max("_max").alias("max_rating"),
                 F.max_by("_min", "date").alias("closing_rating"),
                 F.sum("_n").alias("observations")))


def low_rating_alerts(ratings: DataFrame, threshold: float = 4.2) -> DataFrame:
    """Pages whose monthly closing rating fell below ``threshold`` from at or above it."""
    monthly = _monthly_closing(ratings, ["page_id"]).select("page_id", "month",
                                                            F.col("closing_rating").alias("rating"))
    w = Window.partitionBy("page_id").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months("month", -1)
    return (monthly.withColumn("previous_rating", F.when(adjacent, F.lag("rating").over(w)))
            .where((F.col("rating") < threshold) & (F.col("previous_rating") >= threshold))
            .select("page_id", "month", "previous_rating", "rating"))


def page_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per page, medium and month: rating range, closing rating and observations."""
    return _monthly_closing(ratings, ["page_id", "media"])


def daily_ratings_dedup(ratings: DataFrame) -> DataFrame:
    """The daily rating feed without exact repeated rows."""
    return ratings.distinct()


def run_completion_flag_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_flag_coverage(read_table(spark, base_dir, "completion_history"))


def run_completion_rate_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_rate_change(read_table(spark, base_dir, "completion_history"))


def run_completion_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_field_changes(read_table(spark, base_dir, "completion_history"))


def run_zone_transition_matrix(spark: SparkSession, base_dir: str,
                               franchise: str = DEFAULT_FRANCHISE) -> DataFrame:
    return zone_transition_matrix(
        reputation_zones(shop_period_detail(SourceTables(spark, base_dir), franchise)))


def run_red_zone_streaks(spark: SparkSession, base_dir: str,
                         franchise: str = DEFAULT_FRANCHISE) -> DataFrame:
    """Per shop of one franchise: longest and current run of periods in the red zone."""
    return red_zone_streaks(
        reputation_zones(shop_period_detail(SourceTables(spark, base_dir), franchise)))


def run_reply_rate_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_rate_ranking(read_table(spark, base_dir, "review_reply_history"))


def run_history_duplicate_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_duplicate_periods(read_table(spark, base_dir, "completion_history"))


def run_history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_dedup(read_table(spark, base_dir, "review_reply_history"))


def run_rating_asof_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return rating_asof_period(t.completion_history, t.daily_pages_reviews)


def run_low_rating_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_rating_alerts(read_table(spark, base_dir, "daily_pages_reviews"))


def run_page_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_rating_trend(read_table(spark, base_dir, "daily_pages_reviews"))


def run_daily_ratings_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ratings_dedup(read_table(spark, base_dir, "daily_pages_reviews"))


PAGE_LINKS = ("has_fb", "has_gmb", "has_insta", "has_lkdin_page", "has_lkdin_profil")


def page_link_changes(liaisons: DataFrame) -> DataFrame:
    """Linked pages that a shop gained or lost since its previous snapshot.

    A link is on at a date if any of the shop's rows of that date has it.  Dates without
    a row of the shop are skipped, and dates without a change aren't listed.
    """
    by_date = liaisons.groupBy("erp_shop_id", "date").agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in PAGE_LINKS))
    w = Window.partitionBy("erp_shop_id").orderBy("date")

    def changed(to: int):
        return F.array_compact(F.array(*(
            F.when((F.col(c) == to) & (F.col(f"_{c}") == 1 - to), F.lit(c)) for c in PAGE_LINKS)))

    return (by_date.withColumns({"previous_date": F.lag("date").over(w),
                                 **{f"_{c}": F.lag(c).over(w) for c in PAGE_LINKS}})
            .select("erp_shop_id", "date", "previous_date", changed(1).alias("gained"), changed(0).alias("lost"))
            .where((F.size("gained") > 0) | (F.size("lost") > 0)))


def run_page_link_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_link_changes(read_table(spark, base_dir, "liaison_history"))
