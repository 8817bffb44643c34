"""The franchise report: shop-period detail, reputation zones and period KPIs.

The detail table starts from the completion history and left-joins, on the
exact (period, shop) pair, the reply history, same-day page ratings and
same-month Google profile traffic.  Nothing is deduplicated: a shop with two
pages or a repeated load appears several times, as in the stored history.

Franchise labels are matched ignoring case and accents.  A report of one
franchise filters every input by the spellings in use, so the scans skip other
rows and only the franchise's own pages are aggregated.  A report of all
franchises carries the collated label as ``_fkey``, in joins and as a grouping key.

Plan shape: traffic is aggregated to page-month *before* it meets the
lookups (map-side combine shrinks daily rows ~30x), the three right-hand
sides are shuffled once on (period, shop_id, _fkey) and the left side keeps
that partitioning through all three joins.  Join strategies are left to
adaptive execution, which broadcasts a side only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date, month_start
from vitrine.functions.labels import label_key, with_label
from vitrine.functions.numbers import guarded_percent, round2
from vitrine.functions.zones import ACTIVE, status_label, reputation_zone
from vitrine.sources.tables import SourceTables

DEFAULT_FRANCHISE = "Nidora2025"
DEFAULT_MEDIUM = "gmb"
DEFAULT_SINCE = "2026-01-01"

# Monthly traffic sums: (source measure, output name), in output order.
MONTHLY_MEASURES = [
    ("business_impressions", "impressions_total"),
    ("actions_total", "actions_total"),
    ("call_clicks", "call_clicks"),
    ("website_clicks", "website_clicks"),
    ("business_impressions_desktop_maps", "impressions_desktop_maps"),
    ("business_impressions_desktop_search", "impressions_desktop_search"),
    ("business_impressions_desktop", "impressions_desktop_total"),
    ("business_impressions_mobile_maps", "impressions_mobile_maps"),
    ("business_impressions_mobile_search", "impressions_mobile_search"),
    ("business_impressions_mobile", "impressions_mobile_total"),
    ("business_conversations", "conversations"),
    ("business_direction_requests", "direction_requests"),
    ("clicks", "clicks_total"),
    ("business_bookings", "bookings"),
    ("business_food_orders", "food_orders"),
]
DETAIL_TRAFFIC = ["impressions_total", "actions_total", "call_clicks", "website_clicks"]

DETAIL_COLUMNS = [
    "period", "shop_id", "shop_label", "shop_status", "franchise_label", "completion_rate",
    "total_reviews", "answered_reviews", "response_rate", "rating", "page_id",
    "page_id_right", *DETAIL_TRAFFIC,
]

KPI_COLUMNS = [
    "active_shops", "avg_completion_rate", "avg_reviews", "avg_rating", "avg_response_rate",
    "red_count", "orange_count", "grey_count", "green_count",
    "impressions_sum", "impressions_avg", "actions_sum", "actions_avg",
    "website_clicks_sum", "website_clicks_avg", "call_clicks_sum", "call_clicks_avg",
]

# Column headers of the original French report, for CSV exports.
KPI_LABELS_FR = {
    "active_shops": "Nombre de shops actifs",
    "avg_completion_rate": "taux de complétion moyen",
    "avg_reviews": "Nombre d'avis moyen",
    "avg_rating": "Note moyenne",
    "avg_response_rate": "taux de réponse",
    "red_count": "Nb de fiche dans la zone rouge",
    "orange_count": "Nb de fiche dans la zone orange",
    "grey_count": "Nb de fiche dans la zone grise",
    "green_count": "Nb de fiche dans la zone verte",
    "impressions_sum": "Nb d'impressions globales",
    "impressions_avg": "Nb d'impressions moyen",
    "actions_sum": "Nb d'actions globales",
    "actions_avg": "Nb d'actions moyen",
    "website_clicks_sum": "Nb de clic vers site web",
    "website_clicks_avg": "Nb moyen de clic vers site web",
    "call_clicks_sum": "Nombre de clic sur appel",
    "call_clicks_avg": "Nombre moyen de clic sur appel",
}


def _keyed(df: DataFrame, label_col: str, franchise: str | None) -> DataFrame:
    """Add the collated franchise key; keep only ``franchise`` when given."""
    if franchise is not None:
        df = with_label(df, label_col, franchise)
    return df.withColumn("_fkey", label_key(label_col))


def _shop_id(col: str = "erp_shop_id") -> F.Column:
    """Shop id text as BIGINT ('0042' is 42; text that is not an integer is null)."""
    return F.col(col).try_cast("long")


def ratings_keyed(ratings: DataFrame, media_tools: DataFrame, franchise: str | None,
                  medium: str = DEFAULT_MEDIUM) -> DataFrame:
    """Daily ratings of one medium paired with the franchise lookup (exact id text)."""
    lookup = _keyed(media_tools.select("erp_shop_id", "franchise_label"),
                    "franchise_label", franchise).select("erp_shop_id", "_fkey")
    feed = (with_label(ratings, "media", medium)
            .select("date", "erp_shop_id", "rating", "page_id"))
    return (feed.join(lookup, "erp_shop_id", "inner")
            .select("date", _shop_id().alias("erp_shop_id"), "rating", "page_id", "_fkey"))


def daily_ratings(ratings: DataFrame, media_tools: DataFrame, franchise: str,
                  medium: str = DEFAULT_MEDIUM) -> DataFrame:
    """One franchise's daily page ratings on one medium, newest first."""
    return (ratings_keyed(ratings, media_tools, franchise, medium)
            .drop("_fkey").orderBy(F.col("date").desc()))


def monthly_traffic_keyed(traffic: DataFrame, myspace: DataFrame, media_tools: DataFrame,
                          franchise: str | None, since=DEFAULT_SINCE) -> DataFrame:
    """Traffic per shop, page and month with the fifteen summed measures.

    Each traffic row pairs with every page link and every franchise lookup
    row of the shop, so the sum over a group is the page-month total times
    the number of pairs in the group; aggregating page-months first is
    therefore exact and moves far fewer rows through the joins.  For one franchise, rows of
    other pages go before they are aggregated.
    """
    links = myspace.select("erp_shop_id", F.col("gmb_page_id").alias("page_id"),
                           status_label("inactive").alias("shop_status"))
    lookup = _keyed(media_tools.select("erp_shop_id", "shop_label", "franchise_label"),
                    "franchise_label", franchise)
    bridge = links.join(lookup, "erp_shop_id", "inner")
    daily = traffic.where(F.col("date") >= F.lit(as_date(since)))
    if franchise is not None:
        daily = daily.join(bridge.select("page_id"), "page_id", "left_semi")
    page_month = (daily.groupBy("page_id", month_start("date").alias("date"))
                  .agg(*[F.sum(src).alias(out) for src, out in MONTHLY_MEASURES]))
    # Grouping on the plain label (a hash aggregation); the collated key is a
    # function of it and is added after.
    keys = ["erp_shop_id", "shop_label", "franchise_label", "shop_status", "page_id", "date"]
    return (page_month.join(bridge.drop("_fkey"), "page_id", "inner")
            .withColumn("erp_shop_id", _shop_id())
            .groupBy(*keys)
            .agg(*[F.sum(out).alias(out) for _, out in MONTHLY_MEASURES])
            .withColumn("_fkey", label_key("franchise_label")))


def monthly_performance(traffic: DataFrame, myspace: DataFrame, media_tools: DataFrame,
                        franchise: str, since=DEFAULT_SINCE) -> DataFrame:
    """Monthly Google profile traffic of one franchise, ordered by shop label then month."""
    return (monthly_traffic_keyed(traffic, myspace, media_tools, franchise, since)
            .drop("_fkey").orderBy("shop_label", "date"))


def detail_keyed(t: SourceTables, franchise: str | None, medium: str = DEFAULT_MEDIUM,
                 since=DEFAULT_SINCE) -> DataFrame:
    """Shop-period detail carrying ``_fkey``; all franchises when ``franchise`` is None."""
    # One franchise: every row has the same key, so joins need only the
    # (period, shop) pair.  All franchises: the key joins rows of one franchise.
    keys = ["period", "shop_id"] if franchise is not None else ["period", "shop_id", "_fkey"]
    completion = (_keyed(t.completion_history, "franchise_label", franchise)
                  .where(F.col("shop_status").isNotNull())
                  .select("period", "shop_id", "shop_label", "shop_status", "franchise_label",
                          "completion_rate", "_fkey"))
    replies = (_keyed(t.review_reply_history, "franchise_label", franchise)
               .select(F.col("date").alias("period"), F.col("erp_shop_id").alias("shop_id"),
                       "total_reviews", "answered_reviews", "response_rate", "_fkey"))
    ratings = (ratings_keyed(t.daily_pages_reviews, t.lookup_media_tools, franchise, medium)
               .select(F.col("date").alias("period"), F.col("erp_shop_id").alias("shop_id"),
                       "rating", "page_id", "_fkey"))
    traffic = (monthly_traffic_keyed(t.google_pages_performance_report, t.lookup_myspace,
                                     t.lookup_media_tools, franchise, since)
               .select(F.col("date").alias("period"), F.col("erp_shop_id").alias("shop_id"),
                       F.col("page_id").alias("page_id_right"), *DETAIL_TRAFFIC, "_fkey"))
    if franchise is not None:
        replies, ratings, traffic = (df.drop("_fkey") for df in (replies, ratings, traffic))
    detail = (completion.join(replies, keys, "left")
              .join(ratings, keys, "left")
              .join(traffic, keys, "left"))
    return detail.select(*DETAIL_COLUMNS, "_fkey")


def shop_period_detail(t: SourceTables, franchise: str, medium: str = DEFAULT_MEDIUM,
                       since=DEFAULT_SINCE) -> DataFrame:
    """Completion history of one franchise with replies, same-day ratings and traffic."""
    return detail_keyed(t, franchise, medium, since).drop("_fkey")


def with_zone(detail: DataFrame, threshold: float = 4.2, min_reviews: int = 50,
              missing: str = "green") -> DataFrame:
    return detail.withColumn("color_category",
                             reputation_zone("rating", "total_reviews", threshold,
                                             min_reviews, missing))


def reputation_zones(detail: DataFrame, threshold: float = 4.2, min_reviews: int = 50,
                     missing: str = "green") -> DataFrame:
    """One zone per detail row (repeats stay)."""
    return with_zone(detail, threshold, min_reviews, missing).select(
        "period", "shop_id", "rating", "total_reviews", "color_category")


MEAN_KPIS = {"avg_completion_rate": "completion_rate", "avg_reviews": "total_reviews",
             "avg_rating": "rating", "avg_response_rate": "reply_rate",
             "impressions_avg": "impressions_total", "actions_avg": "actions_total",
             "website_clicks_avg": "website_clicks", "call_clicks_avg": "call_clicks"}
SUM_KPIS = {"impressions_sum": "impressions_total", "actions_sum": "actions_total",
            "website_clicks_sum": "website_clicks", "call_clicks_sum": "call_clicks"}
ZONES = ("red", "orange", "grey", "green")


def kpi_partials(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mergeable KPI parts: row counts, exact decimal sums and value counts."""
    zone = F.col("color_category")
    parts = [F.count(F.lit(1)).alias("active_shops")]
    for name, src in MEAN_KPIS.items():
        parts += [F.sum(F.col(src).cast("decimal(30,6)")).alias(f"_s_{name}"),
                  F.count(src).alias(f"_n_{name}")]
    parts += [F.count_if(zone == F.lit(z)).alias(f"{z}_count") for z in ZONES]
    parts += [F.sum(F.col(src).cast("double")).alias(f"_t_{name}")
              for name, src in SUM_KPIS.items()]
    return rows.groupBy(*group_cols).agg(*parts)


def _merge_partials(parts: DataFrame, group_cols: list[str]) -> DataFrame:
    summed = [c for c in parts.columns if c not in group_cols]
    return parts.groupBy(*group_cols).agg(*[F.sum(c).alias(c) for c in summed])


def kpi_finals(parts: DataFrame, group_cols: list[str]) -> DataFrame:
    def mean(name):
        return round2(F.col(f"_s_{name}").cast("double") / F.col(f"_n_{name}").cast("double"))

    cols = {"active_shops": F.col("active_shops")}
    cols.update({name: mean(name) for name in MEAN_KPIS})
    cols.update({f"{z}_count": F.col(f"{z}_count") for z in ZONES})
    cols.update({name: F.coalesce(F.col(f"_t_{name}"), F.lit(0.0)) for name in SUM_KPIS})
    return parts.select(*group_cols, *[cols[c].alias(c) for c in KPI_COLUMNS])


def kpis(detail: DataFrame, group_cols: list[str], active_label: str = ACTIVE,
         threshold: float = 4.2, min_reviews: int = 50, missing: str = "green") -> DataFrame:
    """The seventeen KPIs of the active detail rows, per ``group_cols``.

    Means are exact decimal sums over value counts, so the result does not
    depend on how rows are partitioned.  When grouping by the collated
    franchise key, rows are first aggregated by the plain label (a hash
    aggregation) and the few partial rows are then merged per key.
    """
    rows = (with_zone(detail, threshold, min_reviews, missing)
            .withColumn("reply_rate", round2(guarded_percent("answered_reviews", "total_reviews")))
            .where(F.col("shop_status") == F.lit(active_label)))
    if "_fkey" in group_cols:
        plain = ["franchise_label" if c == "_fkey" else c for c in group_cols]
        parts = kpi_partials(rows, plain).withColumn("_fkey", label_key("franchise_label"))
        parts = _merge_partials(parts.drop("franchise_label"), group_cols)
    else:
        parts = kpi_partials(rows, group_cols)
    return kpi_finals(parts, group_cols)


def period_kpis(detail: DataFrame, **zone_params) -> DataFrame:
    """Per-period KPIs of a franchise's detail table, ordered by period."""
    return kpis(detail, ["period"], **zone_params).orderBy("period")


def franchise_period_kpis(t: SourceTables, medium: str = DEFAULT_MEDIUM,
                          since=DEFAULT_SINCE) -> DataFrame:
    """Period KPIs of every franchise label of the completion history, in one plan.

    A label's report covers every row whose label matches it ignoring case
    and accents, so two spellings of one franchise get the same figures.
    """
    per_key = kpis(detail_keyed(t, None, medium, since), ["_fkey", "period"])
    labels = (t.completion_history.where(F.col("franchise_label").isNotNull())
              .select("franchise_label").distinct()
              .withColumn("_fkey", label_key("franchise_label")))
    return (labels.join(per_key, "_fkey", "inner")
            .select("franchise_label", "period", *KPI_COLUMNS))


def franchise_zone_counts(t: SourceTables, medium: str = DEFAULT_MEDIUM,
                          since=DEFAULT_SINCE, **zone_params) -> DataFrame:
    """Per franchise label and period: active detail rows in each reputation zone.

    The zone panel of every franchise's report in one plan: rows are counted
    per plain label (hash aggregation), then merged per collated key and
    attached to each label of the completion history.
    """
    zone = F.col("color_category")
    rows = (with_zone(detail_keyed(t, None, medium, since), **zone_params)
            .where(F.col("shop_status") == F.lit(ACTIVE)))
    counts = [F.count_if(zone == F.lit(z)).alias(f"{z}_count") for z in ZONES]
    per_label = (rows.groupBy("franchise_label", "period").agg(*counts)
                 .withColumn("_fkey", label_key("franchise_label")).drop("franchise_label"))
    per_key = _merge_partials(per_label, ["_fkey", "period"])
    labels = (t.completion_history.where(F.col("franchise_label").isNotNull())
              .select("franchise_label").distinct()
              .withColumn("_fkey", label_key("franchise_label")))
    return (labels.join(per_key, "_fkey", "inner")
            .select("franchise_label", "period", *[f"{z}_count" for z in ZONES]))


def run_franchise_zone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return franchise_zone_counts(SourceTables(spark, base_dir))


def run_daily_ratings(spark: SparkSession, base_dir: str, franchise: str = DEFAULT_FRANCHISE,
                      medium: str = DEFAULT_MEDIUM) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return daily_ratings(t.daily_pages_reviews, t.lookup_media_tools, franchise, medium)


def run_monthly_performance(spark: SparkSession, base_dir: str,
                            franchise: str = DEFAULT_FRANCHISE, since=DEFAULT_SINCE) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return monthly_performance(t.google_pages_performance_report, t.lookup_myspace,
                               t.lookup_media_tools, franchise, since)


def run_shop_period_detail(spark: SparkSession, base_dir: str,
                           franchise: str = DEFAULT_FRANCHISE, medium: str = DEFAULT_MEDIUM,
                           since=DEFAULT_SINCE) -> DataFrame:
    return shop_period_detail(SourceTables(spark, base_dir), franchise, medium, since)


def run_reputation_zone(spark: SparkSession, base_dir: str,
                        franchise: str = DEFAULT_FRANCHISE) -> DataFrame:
    return reputation_zones(shop_period_detail(SourceTables(spark, base_dir), franchise))


def run_period_kpis(spark: SparkSession, base_dir: str, franchise: str = DEFAULT_FRANCHISE,
                    medium: str = DEFAULT_MEDIUM, since=DEFAULT_SINCE) -> DataFrame:
    return period_kpis(shop_period_detail(SourceTables(spark, base_dir), franchise, medium, since))


def run_franchise_period_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return franchise_period_kpis(SourceTables(spark, base_dir))


def run_shop_contract_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract status label of every shop-page link of the page lookup."""
    return (SourceTables(spark, base_dir).lookup_myspace
            .select("erp_shop_id", "gmb_page_id",
                    status_label("inactive").alias("contract_status")))
