"""Reference SQL (DuckDB dialect) for the data-quality queries, at their defaults."""

from vitrine.functions.flags import COMPLETION_FLAG_SOURCES, LINK_INDICATORS


def _r2(expr: str) -> str:
    return f"round(({expr}) * 100) / 100"


_MISSING = ", ".join(f"CASE WHEN {src} IS NULL THEN '{flag}' END"
                     for src, flag in COMPLETION_FLAG_SOURCES if src is not None)

LISTING_MISSING_FIELDS_SQL = f"""
SELECT shop_id, shop_label, list_filter([{_MISSING}], lambda x: x IS NOT NULL) AS missing,
  CAST(len(list_filter([{_MISSING}], lambda x: x IS NOT NULL)) AS INTEGER) AS missing_count
FROM listing_extract WHERE shop_id IS NOT NULL
"""

LISTING_VALIDATION_QUARANTINE_SQL = """
WITH c AS (SELECT shop_id, count(*) AS n FROM listing_extract
           WHERE shop_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT l.shop_id, l.completion_rate, l.shop_status,
    CASE WHEN l.shop_id IS NULL THEN 'null_shop_id'
         WHEN c.n > 1 THEN 'duplicate_shop_id'
         WHEN l.completion_rate IS NULL OR isnan(l.completion_rate)
              OR l.completion_rate < 0 OR l.completion_rate > 100 THEN 'bad_completion_rate'
         WHEN l.shop_status IS NULL THEN 'null_status' END AS reason
  FROM listing_extract l LEFT JOIN c ON l.shop_id = c.shop_id)
SELECT *, reason IS NULL AS accepted FROM r
"""

STATUS_DISAGREEMENTS_SQL = """
WITH a AS (SELECT shop_id, list_sort(list(DISTINCT shop_status) FILTER (WHERE shop_status IS NOT NULL)) AS s
           FROM listing_extract WHERE shop_id IS NOT NULL GROUP BY 1),
b AS (SELECT erp_shop_id AS shop_id,
        list_sort(list(DISTINCT statut_du_shop) FILTER (WHERE statut_du_shop IS NOT NULL)) AS s
      FROM liaison_extract WHERE erp_shop_id IS NOT NULL GROUP BY 1),
c AS (SELECT TRY_CAST(erp_shop_id AS BIGINT) AS shop_id,
        list_sort(list(DISTINCT CASE WHEN inactive IS NOT NULL AND inactive <> 0
                                     THEN 'résilié' ELSE 'actif' END)) AS s
      FROM lookup_myspace WHERE TRY_CAST(erp_shop_id AS BIGINT) IS NOT NULL GROUP BY 1),
ids AS (SELECT shop_id FROM a UNION SELECT shop_id FROM b UNION SELECT shop_id FROM c),
j AS (
  SELECT ids.shop_id, coalesce(a.s, []::VARCHAR[]) AS listing_status,
    coalesce(b.s, []::VARCHAR[]) AS liaison_status, coalesce(c.s, []::VARCHAR[]) AS myspace_status
  FROM ids LEFT JOIN a ON a.shop_id = ids.shop_id LEFT JOIN b ON b.shop_id = ids.shop_id
  LEFT JOIN c ON c.shop_id = ids.shop_id)
SELECT * FROM j
WHERE len(list_distinct(list_concat(listing_status, liaison_status, myspace_status))) >= 2
"""

SHOPS_WITHOUT_GMB_LINK_SQL = """
SELECT shop_id, min(shop_label) AS shop_label
FROM listing_extract l
WHERE shop_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM lookup_myspace m
  WHERE m.erp_shop_id = CAST(l.shop_id AS VARCHAR) AND m.gmb_page_id IS NOT NULL)
GROUP BY shop_id
"""

SHOP_SOURCE_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT shop_id AS id FROM listing_extract WHERE shop_id IS NOT NULL),
b AS (SELECT DISTINCT erp_shop_id AS id FROM liaison_extract WHERE erp_shop_id IS NOT NULL),
c AS (SELECT DISTINCT TRY_CAST(erp_shop_id AS BIGINT) AS id FROM lookup_media_tools
      WHERE TRY_CAST(erp_shop_id AS BIGINT) IS NOT NULL),
d AS (SELECT DISTINCT TRY_CAST(erp_shop_id AS BIGINT) AS id FROM lookup_myspace
      WHERE TRY_CAST(erp_shop_id AS BIGINT) IS NOT NULL),
ids AS (SELECT id FROM a UNION SELECT id FROM b UNION SELECT id FROM c UNION SELECT id FROM d)
SELECT ids.id AS shop_id, a.id IS NOT NULL AS in_listing, b.id IS NOT NULL AS in_liaison,
  c.id IS NOT NULL AS in_media_tools, d.id IS NOT NULL AS in_myspace,
  CAST((a.id IS NOT NULL)::INT + (b.id IS NOT NULL)::INT + (c.id IS NOT NULL)::INT
       + (d.id IS NOT NULL)::INT AS INTEGER) AS sources
FROM ids LEFT JOIN a ON a.id = ids.id LEFT JOIN b ON b.id = ids.id
LEFT JOIN c ON c.id = ids.id LEFT JOIN d ON d.id = ids.id
"""

FRANCHISE_LABEL_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT trim(lower(strip_accents(franchise_label))) AS normal, '{t}' AS source,
  franchise_label, count(*) AS row_count
FROM {t} WHERE franchise_label IS NOT NULL GROUP BY franchise_label"""
    for t in ["listing_extract", "lookup_media_tools", "completion_history",
              "review_reply_history", "review_extract"])

_AUDIT = [
    ("listing_extract", "shop_id"), ("liaison_extract", "erp_shop_id"),
    ("lookup_media_tools", "erp_shop_id"), ("lookup_myspace", "erp_shop_id, gmb_page_id"),
    ("daily_pages_reviews", "page_id, date"),
    ("google_pages_performance_report", "page_id, date"), ("review_extract", "review_id"),
    ("completion_history", "period, shop_id"), ("review_reply_history", "erp_shop_id, date"),
]

DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count,
  count(*) AS distinct_keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys,
  CAST(sum(n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})""" for t, k in _AUDIT)

_SHARES = ",\n  ".join(
    f"{_r2(f'CAST(count(*) FILTER (WHERE {src} IS NOT NULL) AS DOUBLE) / count(*) * 100')}"
    f" AS {name[4:]}_share" for src, name in LINK_INDICATORS)

LIAISON_NETWORK_COVERAGE_SQL = f"""
SELECT franchise_id, count(*) AS shops,
  {_SHARES},
  {_r2("CAST(sum(CAST((facebook_page_id IS NOT NULL)::INT + (instagram_page_id IS NOT NULL)::INT + (linkedin_organization_page_id IS NOT NULL)::INT + (linkedin_profile_page_id IS NOT NULL)::INT AS DECIMAL(30,6))) AS DOUBLE) / count(*)")}
    AS avg_total_page
FROM liaison_extract WHERE franchise_id IS NOT NULL GROUP BY franchise_id
"""

SHOP_HEALTH_SCORECARD_SQL = """
WITH s AS (SELECT DISTINCT shop_id FROM listing_extract WHERE shop_id IS NOT NULL),
cp AS (SELECT shop_id, max(period) AS p FROM completion_history
       WHERE period <= DATE '2026-12-01' GROUP BY 1),
c AS (SELECT h.shop_id, max(h.completion_rate) AS completion_rate
      FROM completion_history h JOIN cp ON h.shop_id = cp.shop_id AND h.period = cp.p
      GROUP BY 1),
rp AS (SELECT erp_shop_id, max(date) AS d FROM review_reply_history
       WHERE date <= DATE '2026-12-01' AND erp_shop_id IS NOT NULL GROUP BY 1),
r AS (SELECT h.erp_shop_id AS shop_id, max(h.response_rate) AS response_rate
      FROM review_reply_history h JOIN rp ON h.erp_shop_id = rp.erp_shop_id AND h.date = rp.d
      GROUP BY 1),
dr AS (SELECT * FROM daily_pages_reviews WHERE media = 'gmb' AND date <= DATE '2026-12-01'),
gp AS (SELECT erp_shop_id, max(date) AS d FROM dr GROUP BY 1),
g AS (SELECT TRY_CAST(dr.erp_shop_id AS BIGINT) AS shop_id, min(dr.rating) AS rating
      FROM dr JOIN gp ON dr.erp_shop_id = gp.erp_shop_id AND dr.date = gp.d
      WHERE CAST(TRY_CAST(dr.erp_shop_id AS BIGINT) AS VARCHAR) = dr.erp_shop_id
      GROUP BY 1),
p AS (SELECT erp_shop_id AS shop_id,
        max((facebook_page_id IS NOT NULL)::BIGINT + (instagram_page_id IS NOT NULL)::BIGINT
            + (linkedin_organization_page_id IS NOT NULL)::BIGINT
            + (linkedin_profile_page_id IS NOT NULL)::BIGINT) AS total_page
      FROM liaison_extract GROUP BY 1),
lk AS (SELECT DISTINCT TRY_CAST(erp_shop_id AS BIGINT) AS shop_id, gmb_page_id AS page_id
       FROM lookup_myspace
       WHERE gmb_page_id IS NOT NULL
         AND CAST(TRY_CAST(erp_shop_id AS BIGINT) AS VARCHAR) = erp_shop_id),
t AS (SELECT lk.shop_id, sum(x.business_impressions) AS imp
      FROM lk JOIN google_pages_performance_report x ON x.page_id = lk.page_id
      WHERE x.date BETWEEN DATE '2026-12-01' - 29 AND DATE '2026-12-01'
      GROUP BY 1)
SELECT s.shop_id, c.completion_rate, r.response_rate, g.rating, p.total_page,
  CAST(coalesce(t.imp, 0) AS BIGINT) AS impressions_30d
FROM s LEFT JOIN c ON c.shop_id = s.shop_id LEFT JOIN r ON r.shop_id = s.shop_id
LEFT JOIN g ON g.shop_id = s.shop_id LEFT JOIN p ON p.shop_id = s.shop_id
LEFT JOIN t ON t.shop_id = s.shop_id
"""

# Compares all pairs of shops.
LISTING_DUPLICATE_SHOPS_SQL = r"""
WITH plain AS (
  SELECT DISTINCT shop_id,
    nullif(trim(regexp_replace(lower(strip_accents(shop_label)), '\s+', ' ', 'g')), '') AS name,
    nullif(trim(regexp_replace(lower(strip_accents(street)), '\s+', ' ', 'g')), '')
      || chr(10) || nullif(trim(regexp_replace(lower(strip_accents(zip_code)), '\s+', ' ', 'g')), '') AS address,
    nullif(trim(regexp_replace(lower(strip_accents(email_address)), '\s+', ' ', 'g')), '') AS email,
    nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
  FROM listing_extract WHERE shop_id IS NOT NULL),
names AS (SELECT DISTINCT shop_id, name FROM plain WHERE name IS NOT NULL),
alike AS (
  SELECT a.shop_id, b.shop_id AS other_shop_id, CAST(min(levenshtein(a.name, b.name)) AS INTEGER) AS name_distance
  FROM names a JOIN names b ON a.shop_id < b.shop_id AND abs(length(a.name) - length(b.name)) <= 2
  GROUP BY ALL HAVING min(levenshtein(a.name, b.name)) <= 2),
contacts AS (UNPIVOT plain ON address, email, phone INTO NAME kind VALUE contact)
SELECT shop_id, other_shop_id, name_distance, list_sort(list(DISTINCT a.kind)) AS shared
FROM alike JOIN contacts a USING (shop_id)
  JOIN contacts b ON b.shop_id = other_shop_id AND a.kind = b.kind AND a.contact = b.contact
GROUP BY ALL
"""
