"""Reference SQL (DuckDB dialect) for the review feed queries, at their defaults.

Written the direct way (for the backfill: every period paired with every
loaded version), so that it checks the Spark plans' shortcuts.
"""

_LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
    FROM review_extract WHERE review_id IS NOT NULL) WHERE rn = 1)"""

_MONTH = "CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE)"


def _r2(expr: str) -> str:
    return f"round(({expr}) * 100) / 100"


REPLY_WITHIN_48H_RATE_SQL = f"""
WITH {_LATEST}
SELECT franchise_label, {_MONTH} AS month, count(*) AS reviews,
  count(*) FILTER (WHERE review_reply IS NOT NULL AND replied_at IS NOT NULL
    AND epoch_us(replied_at) - epoch_us(created_at) BETWEEN 0 AND 48 * 3600000000) AS fast,
  {_r2("CAST(count(*) FILTER (WHERE review_reply IS NOT NULL AND replied_at IS NOT NULL AND epoch_us(replied_at) - epoch_us(created_at) BETWEEN 0 AND 48 * 3600000000) AS DOUBLE) / count(*) * 100")} AS share
FROM latest GROUP BY 1, 2
"""

REPLY_LATENCY_BY_SHOP_SQL = f"""
WITH {_LATEST},
t AS (
  SELECT erp_shop_id, (epoch_us(replied_at) - epoch_us(created_at)) / 3600000000.0 AS d,
    epoch_us(replied_at) - epoch_us(created_at) AS us
  FROM latest
  WHERE review_reply IS NOT NULL AND replied_at IS NOT NULL AND replied_at >= created_at),
r AS (
  SELECT *, row_number() OVER (PARTITION BY erp_shop_id ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY erp_shop_id) AS n
  FROM t)
SELECT erp_shop_id, count(*) AS timed,
  CAST(sum(us) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 3600000000.0 AS mean_hours,
  max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN d END) AS median_hours,
  max(d) AS max_hours
FROM r GROUP BY erp_shop_id
"""

UNANSWERED_REVIEW_BACKLOG_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
    FROM review_extract
    WHERE review_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')
  WHERE rn = 1)
SELECT erp_shop_id, count(*) AS backlog, min(created_at) AS oldest_created_at
FROM latest
WHERE review_reply IS NULL
  AND created_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY erp_shop_id
"""

REVIEW_RATING_DISTRIBUTION_SQL = f"""
WITH {_LATEST},
c AS (SELECT erp_shop_id, rating, count(*) AS reviews FROM latest GROUP BY 1, 2)
SELECT erp_shop_id, rating, reviews,
  {_r2("CAST(reviews AS DOUBLE) / sum(reviews) OVER (PARTITION BY erp_shop_id) * 100")} AS share
FROM c
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
WITH {_LATEST}
SELECT erp_shop_id, {_MONTH} AS month, count(*) AS new_reviews,
  count(review_reply) AS answered,
  {_r2("CAST(sum(CAST(rating AS DECIMAL(30,6))) AS DOUBLE) / count(rating)")} AS avg_rating
FROM latest GROUP BY 1, 2
"""

REVIEW_VS_PAGE_RATING_SQL = f"""
WITH {_LATEST},
m AS (
  SELECT page_id, {_MONTH} AS month, count(*) AS reviews,
    CAST(sum(CAST(rating AS DECIMAL(30,6))) AS DOUBLE) / count(rating) AS review_avg
  FROM latest WHERE page_id IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT page_id, date AS month, min(rating) AS page_rating
  FROM daily_pages_reviews WHERE rating IS NOT NULL AND day(date) = 1 GROUP BY 1, 2)
SELECT m.page_id, m.month, m.reviews, m.review_avg, p.page_rating,
  p.page_rating - m.review_avg AS gap
FROM m JOIN p ON m.page_id = p.page_id AND m.month = p.month
"""

REVIEW_VOLUME_HOT_SHOPS_SQL = """
WITH c AS (SELECT erp_shop_id, count(*) AS row_count FROM review_extract GROUP BY 1),
r AS (
  SELECT erp_shop_id, row_count,
    CAST(row_count AS DOUBLE) / (SELECT count(*) FROM review_extract) * 100 AS share,
    rank() OVER (ORDER BY row_count DESC) AS rank
  FROM c)
SELECT * FROM r WHERE rank <= 10
"""

REVIEW_VALIDATION_QUARANTINE_SQL = """
SELECT review_id, ingested_at,
  CASE WHEN erp_shop_id IS NULL THEN 'null_shop'
       WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN 'bad_rating'
       WHEN replied_at < created_at THEN 'reply_before_review'
       WHEN ingested_at < created_at THEN 'loaded_before_created'
       WHEN review_reply IS NOT NULL AND replied_at IS NULL THEN 'reply_time_missing'
  END AS reason,
  (CASE WHEN erp_shop_id IS NULL THEN 1
       WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN 1
       WHEN replied_at < created_at THEN 1
       WHEN ingested_at < created_at THEN 1
       WHEN review_reply IS NOT NULL AND replied_at IS NULL THEN 1 ELSE 0 END) = 0 AS accepted
FROM review_extract
"""

REVIEW_REPLY_BACKFILL_SQL = f"""
WITH p AS (
  SELECT CAST(range AS DATE) AS period,
         timezone('UTC', CAST(range AS TIMESTAMP)) AS pt
  FROM range(TIMESTAMP '2025-02-01', TIMESTAMP '2026-12-02', INTERVAL 1 MONTH)),
v AS (
  SELECT p.period, p.pt, r.*,
    row_number() OVER (PARTITION BY p.period, r.review_id ORDER BY r.ingested_at DESC) AS rn
  FROM p JOIN review_extract r ON r.ingested_at < p.pt
  WHERE r.review_id IS NOT NULL)
SELECT erp_shop_id, period AS date, count(DISTINCT review_id) AS total_reviews,
  count(DISTINCT review_id) FILTER (WHERE review_reply IS NOT NULL
    AND (replied_at IS NULL OR replied_at < pt)) AS answered_reviews,
  {_r2("CAST(count(DISTINCT review_id) FILTER (WHERE review_reply IS NOT NULL AND (replied_at IS NULL OR replied_at < pt)) AS DOUBLE) / count(DISTINCT review_id) * 100")} AS response_rate
FROM v WHERE rn = 1 AND created_at < pt
GROUP BY erp_shop_id, period
"""


REPLY_RATE_TREND_SQL = f"""
WITH b AS ({REVIEW_REPLY_BACKFILL_SQL})
SELECT a.erp_shop_id, a.date, a.total_reviews, a.answered_reviews, a.response_rate,
  p.response_rate AS previous_rate,
  {_r2("a.response_rate - p.response_rate")} AS change
FROM b a LEFT JOIN b p ON a.erp_shop_id IS NOT DISTINCT FROM p.erp_shop_id
  AND p.date = CAST(a.date - INTERVAL 1 MONTH AS DATE)
"""

# Counts up one by one until the shop is in the green zone.
REVIEWS_TO_GREEN_ZONE_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (review_id) erp_shop_id, rating FROM review_extract
  ORDER BY review_id, ingested_at DESC),
shops AS (
  SELECT erp_shop_id, count(*) AS total_reviews, count(rating) AS rated_reviews,
    CAST(coalesce(sum(rating), 0) AS BIGINT) AS stars
  FROM latest WHERE erp_shop_id IS NOT NULL GROUP BY erp_shop_id)
SELECT erp_shop_id, total_reviews, rated_reviews,
  CASE WHEN rated_reviews > 0 THEN stars / rated_reviews END AS average_rating,
  list_filter(range(0, 51 + 6 * total_reviews), lambda k: total_reviews + k >= 50
    AND 10 * (stars + 5 * k) >= 42 * (rated_reviews + k))[1] AS reviews_needed
FROM shops
"""
