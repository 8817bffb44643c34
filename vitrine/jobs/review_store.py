"""The current review table: one row per review, its latest loaded version.

A batch of the raw feed is appended as it comes, and reading keeps each review's version
with the greatest ``ingested_at``.  So a batch costs no more than its own rows, batches may
be merged in any split and order, and one merged twice changes nothing.  ``compact`` in
``vitrine.jobs.cli`` writes a store without its outdated versions to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas
from vitrine.operators.versions import latest_versions


def merge_reviews(batch: DataFrame, store_path: str) -> None:
    """Upsert a batch of the review feed, by ``review_id``."""
    latest_versions(batch).write.mode("append").parquet(store_path)


def read_current_reviews(spark: SparkSession, store_path: str) -> DataFrame:
    return latest_versions(spark.read.schema(schemas.REVIEW_EXTRACT).parquet(store_path))
