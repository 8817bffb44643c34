"""Reference SQL (DuckDB dialect) for the building blocks, at their defaults."""

from vitrine.functions.flags import COMPLETION_FLAG_SOURCES, LINK_INDICATORS
from vitrine.plans.report_sql import SHOP_PERIOD_DETAIL_SQL


def _r2(expr: str) -> str:
    return f"round(({expr}) * 100) / 100"


def _m(col: str, value: str) -> str:
    return f"lower(strip_accents({col})) = lower(strip_accents('{value}'))"


_ZONE = """CASE WHEN rating IS NULL OR total_reviews IS NULL THEN 'green'
    WHEN rating < 4.2 AND total_reviews < 50 THEN 'orange'
    WHEN rating < 4.2 THEN 'red'
    WHEN total_reviews < 50 THEN 'grey' ELSE 'green' END"""

PROJECT_RENAME_SQL = """
SELECT date AS period, erp_shop_id AS shop_id, total_reviews, answered_reviews, response_rate
FROM review_reply_history
"""

DERIVE_COLUMNS_SQL = f"""
SELECT period, shop_id, shop_label, shop_status, franchise_label, completion_rate,
  total_reviews, answered_reviews, response_rate, rating, page_id, page_id_right,
  CAST(impressions_total AS DOUBLE) AS impressions_total,
  CAST(actions_total AS DOUBLE) AS actions_total,
  CAST(call_clicks AS DOUBLE) AS call_clicks,
  CAST(website_clicks AS DOUBLE) AS website_clicks,
  {_ZONE} AS color_category,
  CASE WHEN total_reviews > 0
       THEN {_r2("CAST(answered_reviews AS DOUBLE) / total_reviews * 100")} ELSE 0 END AS reply_rate
FROM ({SHOP_PERIOD_DETAIL_SQL}) d
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM completion_history WHERE shop_status IS NOT NULL"

FILTER_ACTIVE_SQL = "SELECT * FROM completion_history WHERE shop_status = 'actif'"

LOOKUP_LEFT_JOIN_SQL = """
SELECT d.erp_shop_id, d.shop_label, d.page_id, d.date, d.rating, d.rating_count, d.nb_replies,
  d.media, l.franchise_id, l.franchise_label
FROM daily_pages_reviews d LEFT JOIN lookup_media_tools l ON d.erp_shop_id = l.erp_shop_id
"""

FILTER_FRANCHISE_MEDIA_SQL = f"""
SELECT * FROM ({LOOKUP_LEFT_JOIN_SQL}) j
WHERE {_m('franchise_label', 'Nidora2025')} AND {_m('media', 'gmb')}
"""

FILTER_SINCE_SQL = """
SELECT * FROM google_pages_performance_report WHERE date >= DATE '2026-01-01'
"""

PRESENCE_FLAGS_SQL = "SELECT shop_id, " + ", ".join(
    flag if src is None else f"{src} IS NOT NULL AS {flag}"
    for src, flag in COMPLETION_FLAG_SOURCES) + " FROM listing_extract"

PRESENCE_INDICATORS_SQL = "SELECT erp_shop_id, " + ", ".join(
    f"CAST({src} IS NOT NULL AS BIGINT) AS {name}" for src, name in LINK_INDICATORS
) + " FROM liaison_extract"

BRIDGE_INNER_JOIN_SQL = """
SELECT t.page_id, t.date, m.erp_shop_id, m.inactive, l.franchise_id, l.franchise_label,
  t.business_impressions
FROM google_pages_performance_report t
JOIN lookup_myspace m ON m.gmb_page_id = t.page_id
JOIN lookup_media_tools l ON l.erp_shop_id = m.erp_shop_id
"""

SPINE_LEFT_JOIN_SQL = """
SELECT c.period, c.shop_id, c.shop_label, c.shop_status, c.franchise_label, c.completion_rate,
  r.total_reviews, r.answered_reviews, r.response_rate
FROM completion_history c
LEFT JOIN review_reply_history r ON c.period = r.date AND c.shop_id = r.erp_shop_id
WHERE c.shop_status IS NOT NULL
"""

GROUP_FIRST_SQL = """
WITH combo AS (
  SELECT erp_shop_id, shop_label, franchise_label, shop_status, max(ingested_at) AS last_seen
  FROM review_extract GROUP BY 1, 2, 3, 4)
SELECT erp_shop_id, shop_label, franchise_label, shop_status FROM (
  SELECT *, row_number() OVER (PARTITION BY erp_shop_id ORDER BY last_seen DESC,
    shop_label DESC NULLS LAST, franchise_label DESC NULLS LAST,
    shop_status DESC NULLS LAST) AS rn FROM combo) WHERE rn = 1
"""

GROUP_COUNT_SQL = "SELECT erp_shop_id, count(*) AS total_reviews FROM review_extract GROUP BY 1"

GROUP_COUNT_NOT_NULL_SQL = """
SELECT erp_shop_id, count(review_reply) AS answered_reviews FROM review_extract GROUP BY 1
"""

GROUP_SUM_BY_EXPR_SQL = """
SELECT TRY_CAST(l.erp_shop_id AS BIGINT) AS erp_shop_id, l.shop_label, l.franchise_label,
  CASE WHEN m.inactive IS NOT NULL AND m.inactive <> 0 THEN 'résilié' ELSE 'actif' END
    AS shop_status,
  t.page_id, CAST(date_trunc('month', t.date) AS DATE) AS date,
  CAST(sum(business_impressions) AS BIGINT) AS impressions_total,
  CAST(sum(actions_total) AS BIGINT) AS actions_total,
  CAST(sum(call_clicks) AS BIGINT) AS call_clicks,
  CAST(sum(website_clicks) AS BIGINT) AS website_clicks,
  CAST(sum(business_impressions_desktop_maps) AS BIGINT) AS impressions_desktop_maps,
  CAST(sum(business_impressions_desktop_search) AS BIGINT) AS impressions_desktop_search,
  CAST(sum(business_impressions_desktop) AS BIGINT) AS impressions_desktop_total,
  CAST(sum(business_impressions_mobile_maps) AS BIGINT) AS impressions_mobile_maps,
  CAST(sum(business_impressions_mobile_search) AS BIGINT) AS impressions_mobile_search,
  CAST(sum(business_impressions_mobile) AS BIGINT) AS impressions_mobile_total,
  CAST(sum(business_conversations) AS BIGINT) AS conversations,
  CAST(sum(business_direction_requests) AS BIGINT) AS direction_requests,
  CAST(sum(clicks) AS BIGINT) AS clicks_total,
  CAST(sum(business_bookings) AS BIGINT) AS bookings,
  CAST(sum(business_food_orders) AS BIGINT) AS food_orders
FROM google_pages_performance_report t
JOIN lookup_myspace m ON m.gmb_page_id = t.page_id
JOIN lookup_media_tools l ON l.erp_shop_id = m.erp_shop_id
WHERE t.date >= DATE '2026-01-01'
GROUP BY 1, 2, 3, 4, 5, 6
"""

CONDITIONAL_COUNT_SQL = f"""
SELECT period, count(*) FILTER (WHERE shop_status = 'actif') AS active_rows,
  count(*) FILTER (WHERE z = 'red') AS red_count,
  count(*) FILTER (WHERE z = 'orange') AS orange_count,
  count(*) FILTER (WHERE z = 'grey') AS grey_count,
  count(*) FILTER (WHERE z = 'green') AS green_count
FROM (SELECT *, {_ZONE} AS z FROM ({SHOP_PERIOD_DETAIL_SQL}) d) x GROUP BY period
"""

ROUNDED_MEAN_SQL = f"""
SELECT period,
  {_r2("CAST(sum(CAST(completion_rate AS DECIMAL(30,6))) AS DOUBLE) / count(completion_rate)")}
    AS avg_completion_rate
FROM completion_history GROUP BY period
"""

SUM_OR_ZERO_SQL = f"""
SELECT period, coalesce(sum(CAST(impressions_total AS DOUBLE)), 0) AS impressions_sum,
  coalesce(sum(CAST(actions_total AS DOUBLE)), 0) AS actions_sum
FROM ({SHOP_PERIOD_DETAIL_SQL}) d GROUP BY period
"""

SORT_DESC_SQL = "SELECT * FROM daily_pages_reviews"

SORT_MULTI_KEY_SQL = GROUP_SUM_BY_EXPR_SQL

PARSE_DAY_SQL = """
SELECT page_id, date, strftime(date, '%-d-%-m-%Y') AS date_text, date AS parsed
FROM daily_pages_reviews
"""

FORMAT_MONTH_SQL = """
SELECT page_id, date, strftime(date, '%m-%Y') AS month_text FROM google_pages_performance_report
"""

PARSE_MONTH_SQL = """
SELECT page_id, date, CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(date_trunc('month', date) AS DATE) AS month_start
FROM google_pages_performance_report
"""

CAST_INTEGER_SQL = """
SELECT shop_id, completion_rate,
  CAST(trunc(CASE WHEN isnan(completion_rate) THEN NULL ELSE completion_rate END) AS BIGINT)
    AS completion_rate_int
FROM listing_extract
"""

CAST_DOUBLE_SQL = """
SELECT erp_shop_id, date, CAST(total_reviews AS DOUBLE) AS total_reviews,
  CAST(answered_reviews AS DOUBLE) AS answered_reviews
FROM review_reply_history
"""

PERCENT_SQL = """
SELECT erp_shop_id, date,
  CASE WHEN total_reviews <> 0 THEN CAST(answered_reviews AS DOUBLE) / total_reviews * 100 END
    AS percent
FROM review_reply_history
"""

GUARDED_PERCENT_SQL = """
SELECT erp_shop_id, date,
  CASE WHEN total_reviews > 0 THEN CAST(answered_reviews AS DOUBLE) / total_reviews * 100
       ELSE 0 END AS percent
FROM review_reply_history
"""

ROUND_2DP_SQL = f"""
SELECT erp_shop_id, date, response_rate,
  CASE WHEN total_reviews > 0
       THEN {_r2("CAST(answered_reviews AS DOUBLE) / total_reviews * 100")} ELSE 0 END AS rounded
FROM review_reply_history
"""

HORIZONTAL_SUM_SQL = "SELECT shop_id, " + " + ".join(
    f"coalesce({c}, 0)" for c in ["has_facebook", "has_instagram", "has_linkedin",
                                  "has_pinterest", "has_x", "has_logo", "has_cover"]
) + " AS flag_sum FROM listing_extract"

STATUS_LABEL_SQL = """
SELECT erp_shop_id, gmb_page_id, inactive,
  CASE WHEN inactive IS NOT NULL AND inactive <> 0 THEN 'résilié' ELSE 'actif' END AS status
FROM lookup_myspace
"""
