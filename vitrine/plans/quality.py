"""Data-quality checks on the extracts and lookups, run before the jobs.

Shop ids arrive as BIGINT in the extracts and as text in the lookups, where
they may be zero-padded.  ``id_from_text`` reads such text as a decimal
integer (leading zeros ignored, anything else dropped); ``canonical_id``
accepts only the exact decimal form, for checks that compare id text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from vitrine.functions.dates import as_date
from vitrine.functions.flags import COMPLETION_FLAG_SOURCES, TOTAL_PAGE_INDICATORS
from vitrine.functions.numbers import horizontal_sum, percent, round2, stable_mean
from vitrine.functions.zones import status_label
from vitrine.plans.reviews import first_failing_rule
from vitrine.functions.flags import LINK_INDICATORS, presence_indicators
from vitrine.sources.tables import SourceTables, read_table
from vitrine.operators.graph import bipartite_components

NULL_TESTED_FLAGS = [(src, flag) for src, flag in COMPLETION_FLAG_SOURCES if src is not None]


def id_from_text(col: str) -> F.Column:
    """Decimal integer of an id text ('0042' is 42); null when not an integer."""
    return F.col(col).try_cast("long")


def canonical_id(col: str) -> F.Column:
    """Id of a text only when it is exactly the decimal form of the id."""
    parsed = id_from_text(col)
    return F.when(parsed.cast("string") == F.col(col), parsed)


def listing_missing_fields(listing: DataFrame) -> DataFrame:
    """Per listing row with a shop id: the profile fields still missing and their count."""
    missing = F.filter(F.array(*[F.when(F.col(src).isNull(), F.lit(flag))
                                 for src, flag in NULL_TESTED_FLAGS]),
                       lambda x: x.isNotNull())
    return (listing.where(F.col("shop_id").isNotNull())
            .select("shop_id", "shop_label", missing.alias("missing"))
            .withColumn("missing_count", F.size("missing")))


def listing_validation(listing: DataFrame) -> DataFrame:
    """Every listing row with the first failing rule as ``reason`` (null when valid)."""
    counts = (listing.where(F.col("shop_id").isNotNull()).groupBy("shop_id")
              .agg(F.count(F.lit(1)).alias("_copies")))
    rate = F.col("completion_rate")
    rules = [
        ("null_shop_id", F.col("shop_id").isNull()),
        ("duplicate_shop_id", F.col("_copies") > 1),
        ("bad_completion_rate", rate.isNull() | F.isnan(rate) | (rate < 0) | (rate > 100)),
        ("null_status", F.col("shop_status").isNull()),
    ]
    return (listing.join(counts, "shop_id", "left")
            .withColumn("reason", first_failing_rule(rules))
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_copies"))


def status_disagreements(listing: DataFrame, liaisons: DataFrame, myspace: DataFrame) -> DataFrame:
    """Shops whose status values across the three sources hold two or more values."""
    def status_sets(df: DataFrame, id_col: F.Column, status: F.Column, name: str) -> DataFrame:
        return (df.select(id_col.alias("shop_id"), status.alias("_s"))
                .where(F.col("shop_id").isNotNull())
                .groupBy("shop_id")
                .agg(F.array_sort(F.collect_set("_s")).alias(name)))

    a = status_sets(listing, F.col("shop_id"), F.col("shop_status"), "listing_status")
    b = status_sets(liaisons, F.col("erp_shop_id"), F.col("statut_du_shop"), "liaison_status")
    c = status_sets(myspace, id_from_text("erp_shop_id"), status_label("inactive"),
                    "myspace_status")
    empty = F.array().cast("array<string>")
    joined = a.join(b, "shop_id", "full").join(c, "shop_id", "full")
    sets = [F.coalesce(F.col(n), empty).alias(n)
            for n in ("listing_status", "liaison_status", "myspace_status")]
    out = joined.select("shop_id", *sets)
    union = F.array_distinct(F.concat("listing_status", "liaison_status", "myspace_status"))
    return out.where(F.size(union) >= 2)


def shops_without_gmb_link(listing: DataFrame, myspace: DataFrame) -> DataFrame:
    """Listing shops with no page-lookup row holding a Google profile page."""
    shops = (listing.where(F.col("shop_id").isNotNull()).groupBy("shop_id")
             .agg(F.min("shop_label").alias("shop_label")))
    linked = (myspace.where(F.col("gmb_page_id").isNotNull())
              .select(canonical_id("erp_shop_id").alias("shop_id"))
              .where(F.col("shop_id").isNotNull()))
    return shops.join(linked, "shop_id", "left_anti")


def shop_source_coverage(listing: DataFrame, liaisons: DataFrame, media_tools: DataFrame,
                         myspace: DataFrame) -> DataFrame:
    """Which of the four sources know each shop id."""
    sources = [("in_listing", listing.select(F.col("shop_id").alias("id"))),
               ("in_liaison", liaisons.select(F.col("erp_shop_id").alias("id"))),
               ("in_media_tools", media_tools.select(id_from_text("erp_shop_id").alias("id"))),
               ("in_myspace", myspace.select(id_from_text("erp_shop_id").alias("id")))]
    tagged = None
    for i, (_, df) in enumerate(sources):
        part = df.where(F.col("id").isNotNull()).select("id", F.lit(i).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [F.bool_or(F.col("_src") == i).alias(name) for i, (name, _) in enumerate(sources)]
    out = tagged.groupBy(F.col("id").alias("shop_id")).agg(*flags)
    count = sum((F.col(name).cast("int") for name, _ in sources), F.lit(0))
    return out.withColumn("sources", count.cast("int"))


@pandas_udf(StringType())
def normal_label(labels: pd.Series) -> pd.Series:
    """NFKD, combining marks removed, lower case, outer white space removed."""
    def norm(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFKD", text)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return stripped.lower().strip()
    return labels.map(norm)


LABEL_SOURCES = ["listing_extract", "lookup_media_tools", "completion_history",
                 "review_reply_history", "review_extract"]


def franchise_label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw franchise label per source with its normal form and row count.

    Labels are counted first (a hash aggregation per source), so the Python
    normalisation runs once per distinct label, never per row.
    """
    counted = None
    for source, df in tables.items():
        part = (df.where(F.col("franchise_label").isNotNull()).groupBy("franchise_label")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .withColumn("source", F.lit(source)))
        counted = part if counted is None else counted.unionByName(part)
    return counted.select(normal_label("franchise_label").alias("normal"), "source",
                          "franchise_label", "row_count")


AUDIT_KEYS = {
    "listing_extract": ["shop_id"],
    "liaison_extract": ["erp_shop_id"],
    "lookup_media_tools": ["erp_shop_id"],
    "lookup_myspace": ["erp_shop_id", "gmb_page_id"],
    "daily_pages_reviews": ["page_id", "date"],
    "google_pages_performance_report": ["page_id", "date"],
    "review_extract": ["review_id"],
    "completion_history": ["period", "shop_id"],
    "review_reply_history": ["erp_shop_id", "date"],
}


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct keys, repeated keys and exact repeated rows.

    One scan per table: rows are counted per key and distinct row, those counts are summed
    per key, and the per-key totals give every figure.  Within a key, rows are told apart by
    two 64-bit hashes of all columns and of which are null, so long texts aren't shuffled.
    """
    parts = None
    for name, df in tables.items():
        whole = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
        versions = (df.groupBy(*AUDIT_KEYS[name], F.xxhash64(*whole).alias("_a"),
                               F.xxhash64(F.lit(1), *whole).alias("_b"))
                    .agg(F.count(F.lit(1)).alias("_n")))
        per_key = (versions.groupBy(*AUDIT_KEYS[name])
                   .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")))
        audit = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_rows") >= 2).alias("repeated_keys"),
            (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_versions"), F.lit(0)))
            .cast("long").alias("duplicate_rows"))
        part = audit.select(F.lit(name).alias("table_name"), "row_count", "distinct_keys",
                            "repeated_keys", "duplicate_rows")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def liaison_network_coverage(liaisons: DataFrame) -> DataFrame:
    """Per franchise id: shops and the share linked to each network, mean linked pages."""
    snap = (liaisons.where(F.col("franchise_id").isNotNull())
            .select("franchise_id", *presence_indicators(LINK_INDICATORS))
            .withColumn("total_page", horizontal_sum(*TOTAL_PAGE_INDICATORS)))
    shares = [round2(percent(F.sum(name), F.count(F.lit(1)))).alias(f"{name[4:]}_share")
              for _, name in LINK_INDICATORS]
    return (snap.groupBy("franchise_id")
            .agg(F.count(F.lit(1)).alias("shops"), *shares,
                 round2(stable_mean("total_page")).alias("avg_total_page")))


def shop_health_scorecard(t: SourceTables, as_of="2026-12-01") -> DataFrame:
    """One line per listing shop: latest completion, reply rate, rating, pages, traffic."""
    d = F.lit(as_date(as_of))
    shops = t.listing_extract.where(F.col("shop_id").isNotNull()).select("shop_id").distinct()
    completion = (t.completion_history.where(F.col("period") <= d)
                  .groupBy("shop_id", "period").agg(F.max("completion_rate").alias("v"))
                  .groupBy("shop_id").agg(F.max_by("v", "period").alias("completion_rate")))
    replies = (t.review_reply_history.where(F.col("date") <= d)
               .groupBy("erp_shop_id", "date").agg(F.max("response_rate").alias("v"))
               .groupBy("erp_shop_id").agg(F.max_by("v", "date").alias("response_rate"))
               .withColumnRenamed("erp_shop_id", "shop_id"))
    rating = (t.daily_pages_reviews.where((F.col("media") == "gmb") & (F.col("date") <= d))
              .select(canonical_id("erp_shop_id").alias("shop_id"), "date", "rating")
              .where(F.col("shop_id").isNotNull())
              .groupBy("shop_id", "date").agg(F.min("rating").alias("v"))
              .groupBy("shop_id").agg(F.max_by("v", "date").alias("rating")))
    pages = (t.liaison_extract
             .select(F.col("erp_shop_id").alias("shop_id"), *presence_indicators(LINK_INDICATORS))
             .withColumn("total_page", horizontal_sum(*TOTAL_PAGE_INDICATORS))
             .groupBy("shop_id").agg(F.max("total_page").alias("total_page")))
    links = (t.lookup_myspace.select(canonical_id("erp_shop_id").alias("shop_id"),
                                     F.col("gmb_page_id").alias("page_id"))
             .where(F.col("shop_id").isNotNull() & F.col("page_id").isNotNull()).distinct())
    recent = (t.google_pages_performance_report
              .where((F.col("date") <= d) & (F.col("date") >= F.date_sub(d, 29)))
              .groupBy("page_id").agg(F.sum("business_impressions").alias("imp")))
    traffic = (links.join(recent, "page_id").groupBy("shop_id")
               .agg(F.sum("imp").alias("impressions_30d")))
    return (shops.join(completion, "shop_id", "left").join(replies, "shop_id", "left")
            .join(rating, "shop_id", "left").join(pages, "shop_id", "left")
            .join(traffic, "shop_id", "left")
            .select("shop_id", "completion_rate", "response_rate", "rating", "total_page",
                    F.coalesce("impressions_30d", F.lit(0)).cast("long").alias("impressions_30d")))


def shop_page_edges(myspace: DataFrame, liaisons: DataFrame) -> DataFrame:
    """Shop-page edges from the page lookup and the five linked-page columns."""
    edges = myspace.select(id_from_text("erp_shop_id").alias("shop_id"),
                           F.col("gmb_page_id").alias("page_id"))
    for src, _ in LINK_INDICATORS:
        edges = edges.unionByName(liaisons.select(F.col("erp_shop_id").alias("shop_id"),
                                                  F.col(src).alias("page_id")))
    return edges.where(F.col("shop_id").isNotNull() & F.col("page_id").isNotNull())


def run_listing_missing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_missing_fields(read_table(spark, base_dir, "listing_extract"))


def run_status_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return status_disagreements(t.listing_extract, t.liaison_extract, t.lookup_myspace)


def run_shops_without_gmb_link(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return shops_without_gmb_link(t.listing_extract, t.lookup_myspace)


def run_shop_source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return shop_source_coverage(t.listing_extract, t.liaison_extract, t.lookup_media_tools,
                                t.lookup_myspace)


def run_franchise_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return franchise_label_variants({name: read_table(spark, base_dir, name)
                                     for name in LABEL_SOURCES})


def run_duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_key_audit({name: read_table(spark, base_dir, name) for name in AUDIT_KEYS})


def run_liaison_network_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return liaison_network_coverage(read_table(spark, base_dir, "liaison_extract"))


def run_shop_health_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return shop_health_scorecard(SourceTables(spark, base_dir))


def run_shop_page_components(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return bipartite_components(shop_page_edges(t.lookup_myspace, t.liaison_extract))
