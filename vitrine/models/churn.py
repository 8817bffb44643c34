"""Churn risk: which shops are likely to terminate their contract.

An example is a shop in a month in which it was active.  Its features are what was known by
then: profile completeness, reviews and reply rate of that month's snapshots, and the rating
and profile traffic of the month before.  Its label says whether the shop's status turned to
terminated within the next three months.  A logistic regression (Spark ML, distributed
L-BFGS) learns from these and scores every active shop by its latest month.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.functions.labels import with_label
from vitrine.functions.zones import ACTIVE, TERMINATED
from vitrine.models.persist import saved_and_reloaded
from vitrine.operators.lineage import materialized
from vitrine.plans.quality import canonical_id
from vitrine.schemas import BOOLEAN_FLAGS
from vitrine.sources.tables import SourceTables

FEATURES = ["completion_rate", "filled_fields", "total_reviews", "response_rate", "rating",
            "impressions", "actions"]
HORIZON_MONTHS = 3


def shop_months(t: SourceTables) -> DataFrame:
    """Per shop and month of the completion history: status, features and ``terminated``.

    ``terminated`` is 1.0 if the status turns to terminated within the next three months, and
    null where the history doesn't reach that far or doesn't list the shop again.  Of several
    snapshots in a month the latest counts.
    """
    filled = sum((F.col(f).cast("int") for f in BOOLEAN_FLAGS), F.lit(0))
    profile = (t.completion_history
               .groupBy("shop_id", month_start("period").alias("month"))
               .agg(F.max(F.struct("period", "shop_status", "completion_rate",
                                   filled.alias("filled_fields"))).alias("last"))
               .select("shop_id", "month", "last.shop_status", "last.completion_rate", "last.filled_fields"))
    replies = (t.review_reply_history.where(F.col("erp_shop_id").isNotNull())
               .groupBy(F.col("erp_shop_id").alias("shop_id"), month_start("date").alias("month"))
               .agg(F.max(F.struct("date", "total_reviews", "response_rate")).alias("last"))
               .select("shop_id", "month", "last.total_reviews", "last.response_rate"))
    next_month = F.add_months(month_start("date"), 1).alias("month")
    rating = (with_label(t.daily_pages_reviews, "media", "gmb")
              .groupBy(canonical_id("erp_shop_id").alias("shop_id"), next_month)
              .agg(F.avg("rating").alias("rating")))
    links = t.lookup_myspace.select(canonical_id("erp_shop_id").alias("shop_id"),
                                    F.col("gmb_page_id").alias("page_id")).distinct()
    traffic = (t.google_pages_performance_report.groupBy("page_id", next_month)
               .agg(F.sum("business_impressions").alias("impressions"), F.sum("actions_total").alias("actions"))
               .join(links, "page_id").groupBy("shop_id", "month")
               .agg(F.sum("impressions").alias("impressions"), F.sum("actions").alias("actions")))
    rows = profile
    for features in (replies, rating, traffic):
        rows = rows.join(features, ["shop_id", "month"], "left")
    number = F.year("month") * 12 + F.month("month")
    ahead = Window.partitionBy("shop_id").orderBy(number).rangeBetween(1, HORIZON_MONTHS)
    last_month = t.completion_history.select(F.max(month_start("period"))).scalar()
    ends = F.max(F.coalesce(F.col("shop_status") == TERMINATED, F.lit(False)).cast("double")).over(ahead)
    return rows.select(
        "shop_id", "month", "shop_status", *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.when(F.add_months("month", HORIZON_MONTHS) <= last_month, ends).alias("terminated"))


def active_shops(t: SourceTables) -> DataFrame:
    """Listed shops, but for those whose pages are all terminated in the page lookup."""
    ended = (t.lookup_myspace.groupBy(canonical_id("erp_shop_id").alias("shop_id"))
             .agg(F.min(F.coalesce(F.col("inactive") != 0, F.lit(False))).alias("ended")).where("ended"))
    shops = t.listing_extract.where(F.col("shop_id").isNotNull()).select("shop_id").distinct()
    return shops.join(ended, "shop_id", "left_anti")


def churn_pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="terminated", featuresCol="features", maxIter=50,
                           regParam=0.01),
    ])


def churn_risk(examples: DataFrame, current: DataFrame, seed: int = 42) -> tuple[DataFrame, float, float]:
    """Learn from ``examples`` and score the shops of ``current``.

    A fifth of the shops, with all their months, is held out.  Returns the scores
    (``shop_id``, ``churn_probability``), the held-out area under the ROC curve, and that of a
    simple baseline: the less complete a profile, the likelier its shop leaves.
    """
    held_out = F.pmod(F.xxhash64("shop_id", F.lit(seed)), F.lit(5)) == 0
    model = saved_and_reloaded(churn_pipeline().fit(examples.where(~held_out)), "churn_model")
    tested = model.transform(examples.where(held_out)).withColumn(
        "incomplete", -F.coalesce("completion_rate", F.lit(0.0)))
    auc, baseline = (BinaryClassificationEvaluator(labelCol="terminated", rawPredictionCol=c).evaluate(tested)
                     for c in ("rawPrediction", "incomplete"))
    scored = (model.transform(current)
              .select("shop_id", vector_to_array("probability")[1].alias("churn_probability")))
    return scored, auc, baseline


def run_churn_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability of every active shop, with held-out AUC of the model and of a baseline."""
    t = SourceTables(spark, base_dir)
    months = materialized(shop_months(t))
    examples = months.where((F.col("shop_status") == ACTIVE) & F.col("terminated").isNotNull())
    latest = months.groupBy("shop_id").agg(F.max(F.struct("month", *FEATURES)).alias("last"))
    current = active_shops(t).join(latest, "shop_id", "left").select("shop_id", *[f"last.{c}" for c in FEATURES])
    scored, auc, baseline = churn_risk(examples, current)
    return scored.withColumns({"heldout_auc": F.lit(float(auc)), "baseline_auc": F.lit(float(baseline))})
