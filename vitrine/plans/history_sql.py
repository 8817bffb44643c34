"""Reference SQL (DuckDB dialect) for the history and rating queries, at their defaults."""

from vitrine.plans.report_sql import REPUTATION_ZONE_SQL
from vitrine.schemas import BOOLEAN_FLAGS, COMPLETION_FLAGS, COPIED_INT_FLAGS


def _r2(expr: str) -> str:
    return f"round(({expr}) * 100) / 100"


def _filled(flag: str) -> str:
    if flag in COPIED_INT_FLAGS:
        return f"count(*) FILTER (WHERE {flag} IS NOT NULL AND {flag} <> 0)"
    return f"count(*) FILTER (WHERE {flag})"


COMPLETION_FLAG_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT franchise_label, period, '{f}' AS field, count(*) AS shops,
  {_filled(f)} AS filled,
  {_r2(f"CAST({_filled(f)} AS DOUBLE) / count(*) * 100")} AS share
FROM completion_history GROUP BY franchise_label, period""" for f in COMPLETION_FLAGS)

COMPLETION_RATE_CHANGE_SQL = """
WITH s AS (SELECT shop_id, period, max(completion_rate) AS completion_rate
           FROM completion_history GROUP BY 1, 2)
SELECT shop_id, period, completion_rate,
  lag(period) OVER w AS previous_period, lag(completion_rate) OVER w AS previous_rate,
  completion_rate - lag(completion_rate) OVER w AS change
FROM s WINDOW w AS (PARTITION BY shop_id ORDER BY period)
"""

_SORTED = sorted(BOOLEAN_FLAGS)
_AGG = ", ".join(f"bool_or({f}) AS {f}" for f in _SORTED)
_PREV = ", ".join(f"lag({f}) OVER w AS p_{f}" for f in _SORTED)


def _names(cond: str) -> str:
    items = ", ".join(f"CASE WHEN {cond.format(f=f)} THEN '{f}' END" for f in _SORTED)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


COMPLETION_FIELD_CHANGES_SQL = f"""
WITH s AS (SELECT shop_id, period, {_AGG} FROM completion_history GROUP BY 1, 2),
p AS (SELECT *, lag(period) OVER w AS previous_period, {_PREV}
      FROM s WINDOW w AS (PARTITION BY shop_id ORDER BY period)),
c AS (SELECT shop_id, period, previous_period,
        {_names("NOT p_{f} AND {f}")} AS gained,
        {_names("p_{f} AND NOT {f}")} AS lost
      FROM p WHERE previous_period IS NOT NULL)
SELECT * FROM c WHERE len(gained) > 0 OR len(lost) > 0
"""

ZONE_TRANSITION_MATRIX_SQL = f"""
WITH z AS ({REPUTATION_ZONE_SQL}),
s AS (
  SELECT shop_id, period,
    min(CASE color_category WHEN 'red' THEN 0 WHEN 'orange' THEN 1 WHEN 'grey' THEN 2
        ELSE 3 END) AS zr
  FROM z GROUP BY 1, 2),
m AS (
  SELECT period AS from_period, lead(period) OVER w AS to_period, zr AS fz,
    lead(zr) OVER w AS tz
  FROM s WINDOW w AS (PARTITION BY shop_id ORDER BY period))
SELECT from_period, to_period,
  ['red', 'orange', 'grey', 'green'][fz + 1] AS from_zone,
  ['red', 'orange', 'grey', 'green'][tz + 1] AS to_zone,
  count(*) AS shops
FROM m WHERE to_period IS NOT NULL GROUP BY 1, 2, 3, 4
"""

REPLY_RATE_RANKING_SQL = """
WITH r AS (SELECT * FROM review_reply_history
           WHERE erp_shop_id IS NOT NULL AND response_rate IS NOT NULL),
b AS (SELECT erp_shop_id, date, max(response_rate) AS response_rate FROM r GROUP BY 1, 2),
l AS (SELECT DISTINCT franchise_label, date, erp_shop_id FROM r)
SELECT l.franchise_label, l.date, l.erp_shop_id, b.response_rate,
  rank() OVER (PARTITION BY l.franchise_label, l.date ORDER BY b.response_rate DESC) AS rank
FROM l JOIN b ON l.erp_shop_id = b.erp_shop_id AND l.date = b.date
"""

HISTORY_DUPLICATE_PERIODS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM completion_history GROUP BY ALL)
SELECT period, shop_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions
FROM v GROUP BY period, shop_id HAVING sum(n) >= 2
"""

HISTORY_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY erp_shop_id, date ORDER BY
    total_reviews DESC NULLS LAST, answered_reviews DESC NULLS LAST,
    response_rate DESC NULLS LAST, shop_label DESC NULLS LAST,
    franchise_label DESC NULLS LAST, shop_status DESC NULLS LAST) AS rn
  FROM review_reply_history) WHERE rn = 1
"""

RATING_ASOF_PERIOD_SQL = """
WITH k AS (SELECT DISTINCT shop_id, period FROM completion_history),
c AS (
  SELECT k.shop_id, k.period, d.date, d.rating
  FROM k JOIN daily_pages_reviews d
    ON d.erp_shop_id = CAST(k.shop_id AS VARCHAR) AND d.date <= k.period
  WHERE d.media = 'gmb' AND d.rating IS NOT NULL),
best AS (
  SELECT shop_id, period, max(date) AS rating_date FROM c GROUP BY 1, 2),
r AS (
  SELECT b.shop_id, b.period, b.rating_date, min(c.rating) AS rating
  FROM best b JOIN c ON c.shop_id = b.shop_id AND c.period = b.period
    AND c.date = b.rating_date
  GROUP BY 1, 2, 3)
SELECT k.shop_id, k.period, r.rating_date, r.rating,
  CAST(k.period - r.rating_date AS INTEGER) AS age_days
FROM k LEFT JOIN r ON r.shop_id = k.shop_id AND r.period = k.period
"""

_CLOSING = """
WITH r AS (SELECT * FROM daily_pages_reviews WHERE rating IS NOT NULL),
m AS (
  SELECT {keys}, CAST(date_trunc('month', date) AS DATE) AS month, min(rating) AS min_rating,
    max(rating) AS max_rating, count(*) AS observations, max(date) AS last_day
  FROM r GROUP BY ALL),
c AS (
  SELECT m.*, (SELECT min(r.rating) FROM r WHERE {join} AND r.date = m.last_day)
    AS closing_rating
  FROM m)"""

PAGE_RATING_TREND_SQL = _CLOSING.format(
    keys="page_id, media", join="r.page_id = m.page_id AND r.media IS NOT DISTINCT FROM m.media") + """
SELECT page_id, media, month, min_rating, max_rating, closing_rating, observations FROM c
"""

LOW_RATING_ALERTS_SQL = _CLOSING.format(keys="page_id", join="r.page_id = m.page_id") + """
SELECT a.page_id, a.month, b.closing_rating AS previous_rating, a.closing_rating AS rating
FROM c a JOIN c b ON a.page_id = b.page_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
WHERE a.closing_rating < 4.2 AND b.closing_rating >= 4.2
"""

DAILY_RATINGS_DEDUP_SQL = "SELECT DISTINCT * FROM daily_pages_reviews"

RED_ZONE_STREAKS_SQL = f"""
WITH z AS ({REPUTATION_ZONE_SQL}),
s AS (
  SELECT shop_id, period,
    min(CASE color_category WHEN 'red' THEN 0 WHEN 'orange' THEN 1 WHEN 'grey' THEN 2
        ELSE 3 END) = 0 AS is_red
  FROM z GROUP BY 1, 2),
i AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY period)
          - row_number() OVER (PARTITION BY shop_id, is_red ORDER BY period) AS island,
        max(period) OVER (PARTITION BY shop_id) AS last_period
  FROM s),
r AS (
  SELECT shop_id, island, count(*) AS len, max(period) AS run_end, max(last_period) AS last_period
  FROM i WHERE is_red GROUP BY 1, 2)
SELECT s.shop_id, max(s.period) AS last_period,
  coalesce((SELECT max(len) FROM r WHERE r.shop_id = s.shop_id), 0) AS longest_streak,
  coalesce((SELECT max(len) FROM r WHERE r.shop_id = s.shop_id AND r.run_end = r.last_period), 0)
    AS current_streak
FROM s GROUP BY s.shop_id
"""

PAGE_LINK_CHANGES_SQL = """
WITH links AS (
  SELECT DISTINCT erp_shop_id, date, link FROM (
    UNPIVOT liaison_history ON has_fb, has_gmb, has_insta, has_lkdin_page, has_lkdin_profil
    INTO NAME link VALUE is_on) WHERE is_on = 1),
dates AS (
  SELECT erp_shop_id, date, lag(date) OVER (PARTITION BY erp_shop_id ORDER BY date) AS previous_date
  FROM (SELECT DISTINCT erp_shop_id, date FROM liaison_history)),
compared AS (
  SELECT d.*,
    coalesce((SELECT list(link ORDER BY link) FROM links n WHERE n.erp_shop_id = d.erp_shop_id AND n.date = d.date), []) AS now,
    coalesce((SELECT list(link ORDER BY link) FROM links n WHERE n.erp_shop_id = d.erp_shop_id AND n.date = d.previous_date), []) AS earlier
  FROM dates d WHERE previous_date IS NOT NULL)
SELECT erp_shop_id, date, previous_date,
  list_filter(now, lambda x: NOT list_contains(earlier, x)) AS gained,
  list_filter(earlier, lambda x: NOT list_contains(now, x)) AS lost
FROM compared WHERE now <> earlier
"""

# Looks at every shop in every month of its franchise.
ACTIVE_SHOP_MOVEMENTS_SQL = """
WITH periods AS (
  SELECT franchise_label, shop_id, period, bool_or(shop_status = 'actif') AS active
  FROM completion_history WHERE shop_status IS NOT NULL GROUP BY ALL),
states AS (
  SELECT franchise_label, shop_id, CAST(date_trunc('month', period) AS DATE) AS month, active FROM periods
  QUALIFY row_number() OVER (PARTITION BY franchise_label, shop_id, date_trunc('month', period) ORDER BY period DESC) = 1),
months AS (
  SELECT franchise_label, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM states GROUP BY franchise_label),
every AS (
  SELECT m.franchise_label, m.month, d.shop_id, s.active
  FROM months m JOIN (SELECT DISTINCT franchise_label, shop_id FROM states) d
    ON m.franchise_label IS NOT DISTINCT FROM d.franchise_label
  LEFT JOIN states s ON s.franchise_label IS NOT DISTINCT FROM m.franchise_label
    AND s.shop_id = d.shop_id AND s.month = m.month),
steps AS (
  SELECT *, coalesce(lag(active) OVER w, false) AS was, count(active) OVER (
      PARTITION BY franchise_label, shop_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS known
  FROM every WINDOW w AS (PARTITION BY franchise_label, shop_id ORDER BY month))
SELECT franchise_label, month, count(*) FILTER (WHERE was) AS opening,
  count(*) FILTER (WHERE active AND NOT known) AS joined,
  count(*) FILTER (WHERE active AND NOT was AND known) AS resumed,
  count(*) FILTER (WHERE was AND NOT active) AS stopped,
  count(*) FILTER (WHERE was AND active IS NULL) AS missing,
  count(*) FILTER (WHERE active) AS closing
FROM steps GROUP BY franchise_label, month
"""
