"""Reference SQL (DuckDB dialect) for the traffic queries, at their defaults."""

from vitrine.schemas import BOOLEAN_FLAGS

_MONTH = "CAST(date_trunc('month', date) AS DATE)"


def _r2(expr: str) -> str:
    return f"round(({expr}) * 100) / 100"


TRAFFIC_MONTHLY_ALL_PAGES_SQL = f"""
SELECT page_id, {_MONTH} AS month, count(*) AS days,
  CAST(sum(business_impressions) AS BIGINT) AS business_impressions,
  CAST(sum(actions_total) AS BIGINT) AS actions_total,
  CAST(sum(call_clicks) AS BIGINT) AS call_clicks,
  CAST(sum(website_clicks) AS BIGINT) AS website_clicks,
  CAST(sum(clicks) AS BIGINT) AS clicks
FROM google_pages_performance_report GROUP BY 1, 2
"""

TRAFFIC_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT page_id, {_MONTH} AS month, CAST(sum(business_impressions) AS BIGINT) AS impressions
  FROM google_pages_performance_report GROUP BY 1, 2)
SELECT a.page_id, a.month, a.impressions, b.impressions AS previous,
  CASE WHEN b.impressions IS NULL OR b.impressions = 0 THEN NULL
       ELSE {_r2("CAST(a.impressions - b.impressions AS DOUBLE) / b.impressions * 100")} END
    AS change_pct
FROM m a LEFT JOIN m b
  ON a.page_id = b.page_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

TOP_SHOPS_BY_ACTIONS_SQL = f"""
WITH a AS (
  SELECT l.franchise_id, CAST(date_trunc('month', t.date) AS DATE) AS month, m.erp_shop_id,
    CAST(coalesce(sum(t.actions_total), 0) AS BIGINT) AS actions
  FROM google_pages_performance_report t
  JOIN lookup_myspace m ON m.gmb_page_id = t.page_id
  JOIN lookup_media_tools l ON l.erp_shop_id = m.erp_shop_id
  GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY franchise_id, month ORDER BY actions DESC) AS rank
      FROM a)
SELECT * FROM r WHERE rank <= 10
"""

TRAFFIC_DEVICE_MIX_SQL = f"""
WITH s AS (
  SELECT {_MONTH} AS month,
    CAST(sum(business_impressions_desktop_maps) AS BIGINT) AS desktop_maps,
    CAST(sum(business_impressions_desktop_search) AS BIGINT) AS desktop_search,
    CAST(sum(business_impressions_mobile_maps) AS BIGINT) AS mobile_maps,
    CAST(sum(business_impressions_mobile_search) AS BIGINT) AS mobile_search
  FROM google_pages_performance_report GROUP BY 1)
SELECT *,
  CASE WHEN desktop_maps + desktop_search + mobile_maps + mobile_search = 0 THEN NULL
       ELSE {_r2("CAST(mobile_maps + mobile_search AS DOUBLE) / (desktop_maps + desktop_search + mobile_maps + mobile_search) * 100")} END
    AS mobile_pct
FROM s
"""

STALE_TRAFFIC_PAGES_SQL = """
WITH c AS (SELECT DISTINCT gmb_page_id FROM lookup_myspace
           WHERE inactive = 0 AND gmb_page_id IS NOT NULL)
SELECT c.gmb_page_id,
  (SELECT max(date) FROM google_pages_performance_report t
   WHERE t.page_id = c.gmb_page_id AND t.date <= DATE '2026-12-31') AS last_date
FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM google_pages_performance_report t
  WHERE t.page_id = c.gmb_page_id AND t.date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31')
"""

TRAFFIC_DUPLICATE_DAYS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM google_pages_performance_report GROUP BY ALL)
SELECT page_id, date, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY page_id, date HAVING sum(n) >= 2
"""

ORPHAN_TRAFFIC_PAGES_SQL = """
SELECT page_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
  CAST(sum(business_impressions) AS BIGINT) AS impressions
FROM google_pages_performance_report t
WHERE NOT EXISTS (SELECT 1 FROM lookup_myspace m WHERE m.gmb_page_id = t.page_id)
GROUP BY page_id
"""

TRAFFIC_ANOMALY_DAYS_SQL = """
WITH r AS (
  SELECT page_id, date, business_impressions AS impressions
  FROM google_pages_performance_report WHERE business_impressions IS NOT NULL),
b AS (
  SELECT x.page_id, x.date, x.impressions, list_sort(list(y.impressions)) AS prior
  FROM (SELECT *, row_number() OVER () AS rid FROM r) x
  JOIN r y ON y.page_id = x.page_id AND y.date BETWEEN x.date - 90 AND x.date - 1
  GROUP BY x.rid, x.page_id, x.date, x.impressions)
SELECT page_id, date, impressions,
  prior[CAST(ceil(len(prior) / 2.0) AS BIGINT)] AS baseline
FROM b
WHERE len(prior) >= 5 AND prior[CAST(ceil(len(prior) / 2.0) AS BIGINT)] > 0
  AND impressions > 3 * prior[CAST(ceil(len(prior) / 2.0) AS BIGINT)]
"""

_FLAG_ROWS = " UNION ALL ".join(
    f"SELECT shop_id, period, '{flag}' AS field, coalesce(bool_or({flag}), false) AS filled FROM completion_history GROUP BY ALL"
    for flag in BOOLEAN_FLAGS)

# Adds up the traffic of each shop and period from the daily rows.
PROFILE_FIELD_TRAFFIC_LIFT_SQL = f"""
WITH flags AS ({_FLAG_ROWS}),
steps AS (
  SELECT *, lag(filled) OVER (PARTITION BY shop_id, field ORDER BY period) AS was FROM flags
  QUALIFY NOT was),
feed AS (SELECT min(date) AS first, max(date) AS last FROM google_pages_performance_report),
chosen AS (SELECT steps.* FROM steps, feed WHERE first <= period - 30 AND last >= period + 29),
links AS (SELECT DISTINCT TRY_CAST(erp_shop_id AS BIGINT) AS shop_id, gmb_page_id AS page_id FROM lookup_myspace),
sums AS (
  SELECT c.shop_id, c.period, sum(t.business_impressions) FILTER (WHERE t.date < c.period) AS before,
    sum(t.business_impressions) FILTER (WHERE t.date >= c.period) AS after
  FROM (SELECT DISTINCT shop_id, period FROM chosen) c JOIN links USING (shop_id)
  JOIN google_pages_performance_report t ON t.page_id = links.page_id
    AND t.date BETWEEN c.period - 30 AND c.period + 29
  GROUP BY ALL),
totals AS (
  SELECT field, filled, count(*) AS shop_periods, CAST(coalesce(sum(before), 0) AS BIGINT) AS impressions_before,
    CAST(coalesce(sum(after), 0) AS BIGINT) AS impressions_after
  FROM chosen LEFT JOIN sums USING (shop_id, period) GROUP BY field, filled)
SELECT *, CASE WHEN impressions_before <> 0
  THEN (impressions_after - impressions_before) * 100 / impressions_before END AS change_percent
FROM totals
"""
