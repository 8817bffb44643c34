"""Reference SQL (DuckDB dialect) for the report queries.

Parameters are the defaults of the ``run_*`` functions: franchise
Nidora2025 (matched ignoring case and accents), medium gmb, traffic from
2026-01-01.
"""


def _match(col: str, value: str) -> str:
    return f"lower(strip_accents({col})) = lower(strip_accents('{value}'))"


_F = "Nidora2025"

DAILY_RATINGS_SQL = f"""
SELECT d.date, TRY_CAST(d.erp_shop_id AS BIGINT) AS erp_shop_id, d.rating, d.page_id
FROM daily_pages_reviews d JOIN lookup_media_tools l ON d.erp_shop_id = l.erp_shop_id
WHERE {_match('l.franchise_label', _F)} AND {_match('d.media', 'gmb')}
"""

MONTHLY_PERFORMANCE_SQL = f"""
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
WHERE {_match('l.franchise_label', _F)} AND t.date >= DATE '2026-01-01'
GROUP BY 1, 2, 3, 4, 5, 6
"""

SHOP_PERIOD_DETAIL_SQL = f"""
WITH c AS (
  SELECT period, shop_id, shop_label, shop_status, franchise_label, completion_rate
  FROM completion_history
  WHERE {_match('franchise_label', _F)} AND shop_status IS NOT NULL),
r AS (
  SELECT date, erp_shop_id, total_reviews, answered_reviews, response_rate
  FROM review_reply_history WHERE {_match('franchise_label', _F)}),
s AS ({DAILY_RATINGS_SQL}),
g AS ({MONTHLY_PERFORMANCE_SQL})
SELECT c.period, c.shop_id, c.shop_label, c.shop_status, c.franchise_label, c.completion_rate,
  r.total_reviews, r.answered_reviews, r.response_rate, s.rating, s.page_id,
  g.page_id AS page_id_right, g.impressions_total, g.actions_total, g.call_clicks,
  g.website_clicks
FROM c
LEFT JOIN r ON c.period = r.date AND c.shop_id = r.erp_shop_id
LEFT JOIN s ON c.period = s.date AND c.shop_id = s.erp_shop_id
LEFT JOIN g ON c.period = g.date AND c.shop_id = g.erp_shop_id
"""

_ZONE = """CASE WHEN rating IS NULL OR total_reviews IS NULL THEN 'green'
    WHEN rating < 4.2 AND total_reviews < 50 THEN 'orange'
    WHEN rating < 4.2 THEN 'red'
    WHEN total_reviews < 50 THEN 'grey' ELSE 'green' END"""

REPUTATION_ZONE_SQL = f"""
SELECT period, shop_id, rating, total_reviews, {_ZONE} AS color_category
FROM ({SHOP_PERIOD_DETAIL_SQL}) d
"""


def _mean2(col: str) -> str:
    return (f"round(CAST(sum(CAST({col} AS DECIMAL(30,6))) AS DOUBLE) / count({col}) * 100)"
            " / 100")


def _kpis(detail_sql: str, group: str) -> str:
    return f"""
WITH z AS (
  SELECT *, {_ZONE} AS color_category,
    CASE WHEN total_reviews > 0
         THEN round(CAST(answered_reviews AS DOUBLE) / total_reviews * 100 * 100) / 100
         ELSE 0 END AS reply_rate
  FROM ({detail_sql}) d
  WHERE shop_status = 'actif')
SELECT {group},
  count(*) AS active_shops,
  {_mean2('completion_rate')} AS avg_completion_rate,
  {_mean2('total_reviews')} AS avg_reviews,
  {_mean2('rating')} AS avg_rating,
  {_mean2('reply_rate')} AS avg_response_rate,
  count(*) FILTER (WHERE color_category = 'red') AS red_count,
  count(*) FILTER (WHERE color_category = 'orange') AS orange_count,
  count(*) FILTER (WHERE color_category = 'grey') AS grey_count,
  count(*) FILTER (WHERE color_category = 'green') AS green_count,
  coalesce(sum(CAST(impressions_total AS DOUBLE)), 0) AS impressions_sum,
  {_mean2('impressions_total')} AS impressions_avg,
  coalesce(sum(CAST(actions_total AS DOUBLE)), 0) AS actions_sum,
  {_mean2('actions_total')} AS actions_avg,
  coalesce(sum(CAST(website_clicks AS DOUBLE)), 0) AS website_clicks_sum,
  {_mean2('website_clicks')} AS website_clicks_avg,
  coalesce(sum(CAST(call_clicks AS DOUBLE)), 0) AS call_clicks_sum,
  {_mean2('call_clicks')} AS call_clicks_avg
FROM z GROUP BY {group}
"""


PERIOD_KPIS_SQL = _kpis(SHOP_PERIOD_DETAIL_SQL, "period")

SHOP_CONTRACT_STATUS_SQL = """
SELECT erp_shop_id, gmb_page_id,
  CASE WHEN inactive IS NOT NULL AND inactive <> 0 THEN 'résilié' ELSE 'actif' END
    AS contract_status
FROM lookup_myspace
"""


def _key(col: str) -> str:
    return f"lower(strip_accents({col}))"


FRANCHISE_DETAIL_SQL = f"""
WITH c AS (
  SELECT period, shop_id, shop_label, shop_status, franchise_label, completion_rate,
    {_key('franchise_label')} AS k
  FROM completion_history WHERE shop_status IS NOT NULL),
r AS (
  SELECT date, erp_shop_id, total_reviews, answered_reviews, response_rate,
    {_key('franchise_label')} AS k
  FROM review_reply_history),
s AS (
  SELECT d.date, TRY_CAST(d.erp_shop_id AS BIGINT) AS erp_shop_id, d.rating, d.page_id,
    {_key('l.franchise_label')} AS k
  FROM daily_pages_reviews d JOIN lookup_media_tools l ON d.erp_shop_id = l.erp_shop_id
  WHERE {_match('d.media', 'gmb')}),
g AS (
  SELECT TRY_CAST(l.erp_shop_id AS BIGINT) AS erp_shop_id, l.shop_label, l.franchise_label,
    CASE WHEN m.inactive IS NOT NULL AND m.inactive <> 0 THEN 'résilié' ELSE 'actif' END
      AS shop_status,
    t.page_id, CAST(date_trunc('month', t.date) AS DATE) AS date,
    {_key('l.franchise_label')} AS k,
    CAST(sum(business_impressions) AS BIGINT) AS impressions_total,
    CAST(sum(actions_total) AS BIGINT) AS actions_total,
    CAST(sum(call_clicks) AS BIGINT) AS call_clicks,
    CAST(sum(website_clicks) AS BIGINT) AS website_clicks
  FROM google_pages_performance_report t
  JOIN lookup_myspace m ON m.gmb_page_id = t.page_id
  JOIN lookup_media_tools l ON l.erp_shop_id = m.erp_shop_id
  WHERE t.date >= DATE '2026-01-01'
  GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT c.k, c.period, c.shop_id, c.shop_label, c.shop_status, c.franchise_label,
  c.completion_rate, r.total_reviews, r.answered_reviews, r.response_rate, s.rating,
  s.page_id, g.page_id AS page_id_right, g.impressions_total, g.actions_total,
  g.call_clicks, g.website_clicks
FROM c
LEFT JOIN r ON c.period = r.date AND c.shop_id = r.erp_shop_id AND c.k = r.k
LEFT JOIN s ON c.period = s.date AND c.shop_id = s.erp_shop_id AND c.k = s.k
LEFT JOIN g ON c.period = g.date AND c.shop_id = g.erp_shop_id AND c.k = g.k
"""

FRANCHISE_PERIOD_KPIS_SQL = f"""
WITH labels AS (
  SELECT DISTINCT franchise_label, {_key('franchise_label')} AS k
  FROM completion_history WHERE franchise_label IS NOT NULL),
kp AS ({_kpis(FRANCHISE_DETAIL_SQL, 'k, period')})
SELECT labels.franchise_label, kp.* EXCLUDE (k)
FROM labels JOIN kp ON labels.k = kp.k
"""


FRANCHISE_ZONE_COUNTS_SQL = f"""
WITH labels AS (
  SELECT DISTINCT franchise_label, {_key('franchise_label')} AS k
  FROM completion_history WHERE franchise_label IS NOT NULL),
z AS (SELECT k, period, {_ZONE} AS zone FROM ({FRANCHISE_DETAIL_SQL}) d
      WHERE shop_status = 'actif'),
c AS (SELECT k, period,
        count(*) FILTER (WHERE zone = 'red') AS red_count,
        count(*) FILTER (WHERE zone = 'orange') AS orange_count,
        count(*) FILTER (WHERE zone = 'grey') AS grey_count,
        count(*) FILTER (WHERE zone = 'green') AS green_count
      FROM z GROUP BY k, period)
SELECT labels.franchise_label, c.period, c.red_count, c.orange_count, c.grey_count,
  c.green_count
FROM labels JOIN c ON labels.k = c.k
"""


_ALL_FRANCHISES = f"SELECT * EXCLUDE (k) FROM ({FRANCHISE_DETAIL_SQL}) WHERE franchise_label IS NOT NULL"

REPORT_TOTALS_SQL = f"""
SELECT 'shop' AS level, franchise_label, shop_id, * EXCLUDE (franchise_label, shop_id)
FROM ({_kpis(_ALL_FRANCHISES, 'franchise_label, shop_id, period')})
UNION ALL
SELECT 'franchise', franchise_label, NULL, * EXCLUDE (franchise_label)
FROM ({_kpis(_ALL_FRANCHISES, 'franchise_label, period')})
UNION ALL
SELECT 'network', NULL, NULL, * FROM ({_kpis(_ALL_FRANCHISES, 'period')})
"""

REPORT_JOIN_COVERAGE_SQL = f"""
WITH labels AS (
  SELECT DISTINCT franchise_label, {_key('franchise_label')} AS k
  FROM completion_history WHERE franchise_label IS NOT NULL),
d AS (SELECT *, count(*) OVER (PARTITION BY k, period, shop_id) AS copies
      FROM ({FRANCHISE_DETAIL_SQL}) WHERE shop_status = 'actif')
SELECT labels.franchise_label, period, count(*) AS detail_rows, count(DISTINCT shop_id) AS shops,
  count(DISTINCT shop_id) FILTER (WHERE total_reviews IS NOT NULL) AS with_reviews,
  count(DISTINCT shop_id) FILTER (WHERE rating IS NOT NULL) AS with_rating,
  count(DISTINCT shop_id) FILTER (WHERE impressions_total IS NOT NULL) AS with_traffic,
  count(DISTINCT shop_id) FILTER (WHERE total_reviews IS NOT NULL AND rating IS NOT NULL
    AND impressions_total IS NOT NULL) AS complete,
  count(DISTINCT shop_id) FILTER (WHERE copies > 1) AS repeated_shops
FROM labels JOIN d ON labels.k = d.k
GROUP BY labels.franchise_label, period
"""
