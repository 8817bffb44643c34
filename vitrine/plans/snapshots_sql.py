"""Reference SQL (DuckDB dialect) for the snapshot queries at their default period.

Each constant states what the query of the same name returns, over the
source tables registered as views under their own names.  Tests run both and
compare the results as multisets.
"""

from vitrine.functions.flags import COMPLETION_FLAG_SOURCES, LINK_INDICATORS

_FLAGS = ",\n  ".join(
    flag if src is None else f"{src} IS NOT NULL AS {flag}"
    for src, flag in COMPLETION_FLAG_SOURCES)

COMPLETION_SNAPSHOT_SQL = f"""
SELECT DATE '2026-03-01' AS period, shop_id, shop_label, franchise_label, shop_status,
  CAST(trunc(CASE WHEN isnan(completion_rate) THEN NULL ELSE completion_rate END) AS BIGINT)
    AS completion_rate,
  {_FLAGS}
FROM listing_extract
WHERE shop_id IS NOT NULL
"""

REVIEW_REPLY_SNAPSHOT_SQL = """
WITH combo AS (
  SELECT erp_shop_id, shop_label, franchise_label, shop_status,
         count(*) AS n, count(review_reply) AS a, max(ingested_at) AS last_seen
  FROM review_extract
  GROUP BY erp_shop_id, shop_label, franchise_label, shop_status),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY erp_shop_id ORDER BY last_seen DESC,
           shop_label DESC NULLS LAST, franchise_label DESC NULLS LAST,
           shop_status DESC NULLS LAST) AS rn,
         sum(n) OVER (PARTITION BY erp_shop_id) AS total_reviews,
         sum(a) OVER (PARTITION BY erp_shop_id) AS answered_reviews
  FROM combo)
SELECT erp_shop_id, DATE '2026-03-01' AS date, shop_label, franchise_label, shop_status,
  CAST(total_reviews AS BIGINT) AS total_reviews,
  CAST(answered_reviews AS BIGINT) AS answered_reviews,
  round(CAST(answered_reviews AS DOUBLE) / total_reviews * 100 * 100) / 100 AS response_rate
FROM ranked WHERE rn = 1
"""

_INDICATORS = ",\n  ".join(
    f"CAST({src} IS NOT NULL AS BIGINT) AS {name}" for src, name in LINK_INDICATORS)

LIAISONS_SNAPSHOT_SQL = f"""
SELECT DATE '2026-03-01' AS date, erp_shop_id, shop_label, franchise_id,
  statut_du_shop AS shop_status,
  {_INDICATORS},
  CAST((facebook_page_id IS NOT NULL) AS BIGINT) + CAST((instagram_page_id IS NOT NULL) AS BIGINT)
  + CAST((linkedin_organization_page_id IS NOT NULL) AS BIGINT)
  + CAST((linkedin_profile_page_id IS NOT NULL) AS BIGINT) AS total_page
FROM liaison_extract
WHERE franchise_id IS NOT NULL
"""

STAMP_DATE_SQL = """
SELECT erp_shop_id, franchise_id, DATE '2026-03-01' AS date FROM liaison_extract
"""

CUSTOM_SNAPSHOT_SQL = f"""
SELECT period, franchise_label, count(*) AS shops,
  round(CAST(sum(CAST(completion_rate AS DECIMAL(30,6))) AS DOUBLE) / count(completion_rate)
        * 100) / 100 AS avg_completion_rate,
  count(*) FILTER (WHERE has_phone) AS with_phone,
  count(*) FILTER (WHERE has_email) AS with_email,
  count(*) FILTER (WHERE has_website_url) AS with_website
FROM ({COMPLETION_SNAPSHOT_SQL}) s
GROUP BY period, franchise_label
"""
