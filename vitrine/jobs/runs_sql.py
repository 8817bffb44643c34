"""Reference SQL (DuckDB dialect) for the example job and sink runs."""

from vitrine.plans import report_sql, snapshots_sql, traffic_sql

COMPLETION_JOB_SQL = snapshots_sql.COMPLETION_SNAPSHOT_SQL
REVIEW_REPLY_JOB_SQL = snapshots_sql.REVIEW_REPLY_SNAPSHOT_SQL
LIAISONS_JOB_SQL = snapshots_sql.LIAISONS_SNAPSHOT_SQL
REPORT_JOB_SQL = report_sql.PERIOD_KPIS_SQL
TRAFFIC_MONTHLY_UPSERT_SQL = traffic_sql.TRAFFIC_MONTHLY_ALL_PAGES_SQL

CONTRACT_STATUS_JOB_SQL = """
SELECT DATE '2026-03-01' AS date, erp_shop_id,
  CASE WHEN bool_and(coalesce(inactive, 0) <> 0) THEN 'résilié' ELSE 'actif' END
    AS contract_status
FROM lookup_myspace GROUP BY erp_shop_id
"""

CREATE_TABLE_SINK_SQL = "SELECT * FROM completion_history"

CSV_SINK_SQL = "SELECT * FROM review_reply_history"

TYPED_SCAN_SQL = """
SELECT shop_id, shop_label, franchise_label, shop_status, completion_rate, zip_code, country_code
FROM listing_extract
"""

SNAPSHOT_SCAN_SQL = """
SELECT * FROM completion_history
WHERE lower(strip_accents(franchise_label)) = lower(strip_accents('Nidora2025'))
"""

REVIEW_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
  FROM review_extract WHERE review_id IS NOT NULL) WHERE rn = 1
"""
