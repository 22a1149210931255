"""DuckDB reference queries that independently verify the maintenance job results."""

from tillwatch.queries.fraud_sql import LOOKUPS, REPORT, build_report_ctes
from tillwatch.queries.history_sql import BLACKLIST_AUDIT_LOG, TERMINAL_HISTORY

_FINDINGS = "SELECT report_period, passport, event_dt, event_type FROM findings"

DAYS_AFTER_ROLLBACK = f"""
WITH {LOOKUPS},
repeats AS (
    SELECT load_id FROM load_registry
    QUALIFY row_number() OVER (PARTITION BY branch, file_name ORDER BY process_dt, load_id) > 1
        AND category_type = 'transactions'),
marked AS (SELECT *, load_id IN (FROM repeats) AS goes FROM located),
remaining AS (FROM marked WHERE NOT goes),
earlier AS MATERIALIZED (WITH {build_report_ctes("marked")} {_FINDINGS}),
later AS MATERIALIZED (WITH {build_report_ctes("remaining")} {_FINDINGS}),
totals AS (
    SELECT trans_date::DATE AS trans_day,
        count(*) FILTER (goes) AS removed_rows, count(*) FILTER (NOT goes) AS kept_rows,
        coalesce(sum(amt) FILTER (goes), 0)::DECIMAL(28,2) AS removed_amt,
        coalesce(sum(amt) FILTER (NOT goes), 0)::DECIMAL(28,2) AS kept_amt
    FROM marked GROUP BY ALL)
SELECT *, (SELECT count(*) FROM later WHERE report_period = trans_day) AS findings,
    (SELECT count(*) FROM (FROM later EXCEPT FROM earlier) WHERE report_period = trans_day)
        AS findings_added,
    (SELECT count(*) FROM (FROM earlier EXCEPT FROM later) WHERE report_period = trans_day)
        AS findings_withdrawn
FROM totals"""


def _build_storage_tier_query(cutoff: str) -> str:
    return f"""
WITH {REPORT},
placed(table_name, day, is_cold, amt) AS (
    SELECT 'card_transactions', trans_date::DATE, trans_date < DATE '{cutoff}', amt
    FROM card_transactions
    UNION ALL
    SELECT 'fraud_report', event_dt::DATE, event_dt < DATE '{cutoff}', NULL FROM findings
    UNION ALL
    SELECT 'terminal_history', valid_from::DATE, valid_to <= DATE '{cutoff}', NULL
    FROM ({TERMINAL_HISTORY})
    UNION ALL
    SELECT 'blacklist_intervals', effective_from::DATE, effective_to <= DATE '{cutoff}', NULL
    FROM blacklist
    UNION ALL
    SELECT 'blacklist_audit_log', valid_from::DATE, valid_to <= DATE '{cutoff}', NULL
    FROM ({BLACKLIST_AUDIT_LOG}))
SELECT table_name, day, count(*) FILTER (is_cold IS NOT TRUE) AS kept_rows,
    count(*) FILTER (is_cold) AS cold_rows,
    coalesce(sum(amt) FILTER (is_cold IS NOT TRUE), 0)::DECIMAL(28,2) AS kept_amt,
    coalesce(sum(amt) FILTER (is_cold), 0)::DECIMAL(28,2) AS cold_amt
FROM placed GROUP BY ALL"""


STORAGE_TIER_COUNTS = _build_storage_tier_query("2024-02-01")
ROWS_AFTER_RESTORE = _build_storage_tier_query("2024-01-30")
