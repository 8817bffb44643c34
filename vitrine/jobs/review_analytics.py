"""Review analytics job: every latest-version metric from one pass over the feed.

Each review metric counts a review once, by its latest loaded version.
Computed separately, every metric would shuffle the whole feed by review id
again.  This job does that once, writes the latest versions to
``<out>/latest_reviews`` (reliable storage, so a lost executor never forces
the shuffle to be redone), and derives all metric tables from that copy.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrine import schemas
from vitrine.operators.versions import latest_versions
from vitrine.plans import reviews as metrics

METRICS = {
    "reply_within_48h_rate": lambda latest, spark, sources: metrics.reply_within_48h_rate(
        latest, is_latest=True),
    "reply_latency_by_shop": lambda latest, spark, sources: metrics.reply_latency_by_shop(
        latest, is_latest=True),
    "approx_reply_latency_quantiles": lambda latest, spark, sources:
        metrics.approx_reply_latency_quantiles(latest, is_latest=True),
    "review_rating_distribution": lambda latest, spark, sources:
        metrics.review_rating_distribution(latest, is_latest=True),
    "monthly_review_volume": lambda latest, spark, sources: metrics.monthly_review_volume(
        latest, is_latest=True),
    "review_vs_page_rating": lambda latest, spark, sources: metrics.review_vs_page_rating(
        latest, spark.read.schema(schemas.DAILY_PAGES_REVIEWS).parquet(sources["ratings"]),
        is_latest=True),
}


def review_analytics_job(spark: SparkSession, reviews_path: str, ratings_path: str,
                         out_dir: str, overwrite: bool = False) -> dict[str, str]:
    """Write every latest-version review metric under ``out_dir``; return their paths.

    Existing outputs are an error unless ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    reviews = spark.read.schema(schemas.REVIEW_EXTRACT).parquet(reviews_path)
    latest_path = f"{out_dir}/latest_reviews"
    latest_versions(reviews).write.mode(mode).parquet(latest_path)
    latest = spark.read.schema(schemas.REVIEW_EXTRACT).parquet(latest_path)
    written = {"latest_reviews": latest_path}
    for name, build in METRICS.items():
        path = f"{out_dir}/{name}"
        build(latest, spark, {"ratings": ratings_path}).write.mode(mode).parquet(path)
        written[name] = path
    return written
