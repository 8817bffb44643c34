"""Reference SQL (DuckDB dialect): the final results the streaming runs must reach."""

from vitrine.plans.traffic_sql import TRAFFIC_MONTHLY_ALL_PAGES_SQL

REVIEW_INGEST_STREAM_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', created_at) AS DATE) AS created_day FROM review_extract
"""

REVIEW_STREAM_REPLY_SNAPSHOT_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
    FROM review_extract WHERE review_id IS NOT NULL) WHERE rn = 1)
SELECT erp_shop_id, count(*) AS total_reviews, count(review_reply) AS answered_reviews,
  round(CAST(count(review_reply) AS DOUBLE) / count(*) * 100 * 100) / 100 AS response_rate
FROM latest GROUP BY erp_shop_id
"""

UNANSWERED_STREAM_ALERTS_SQL = """
WITH v AS (
  SELECT *, review_reply IS NOT NULL AND (replied_at IS NULL
      OR epoch_us(replied_at) - epoch_us(created_at) <= 48 * 3600000000) AS in_time,
    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, erp_shop_id DESC NULLS LAST,
                       created_at DESC) AS rn
  FROM review_extract WHERE review_id IS NOT NULL),
s AS (
  SELECT review_id, bool_or(in_time) AS answered,
    max(CASE WHEN rn = 1 THEN erp_shop_id END) AS erp_shop_id,
    max(CASE WHEN rn = 1 THEN created_at END) AS created_at
  FROM v GROUP BY review_id)
SELECT review_id, erp_shop_id, created_at FROM s
WHERE NOT answered
  AND created_at <= (SELECT max(created_at) FROM review_extract) - INTERVAL 48 HOUR
"""

TRAFFIC_STREAM_MONTHLY_SQL = TRAFFIC_MONTHLY_ALL_PAGES_SQL

RATING_STREAM_LATEST_SQL = """
WITH r AS (SELECT * FROM daily_pages_reviews WHERE rating IS NOT NULL),
d AS (SELECT page_id, media, max(date) AS rating_date FROM r GROUP BY 1, 2)
SELECT d.page_id, d.media, d.rating_date, min(r.rating) AS rating,
  max(r.rating_count) AS rating_count
FROM d JOIN r ON r.page_id = d.page_id AND r.media IS NOT DISTINCT FROM d.media
  AND r.date = d.rating_date
GROUP BY 1, 2, 3
"""

TRAFFIC_SILENCE_ALERTS_SQL = """
WITH days AS (
  SELECT page_id, date, lead(date) OVER (PARTITION BY page_id ORDER BY date) AS resumed_date
  FROM (SELECT DISTINCT page_id, date FROM google_pages_performance_report))
SELECT page_id, date AS last_date, resumed_date FROM days
WHERE coalesce(resumed_date - date > 60, true)
  AND date + 60 <= (SELECT max(date) FROM google_pages_performance_report)
"""
