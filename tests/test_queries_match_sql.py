"""Test every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import assert_tables_equal, run_sql, write_tables
from tillwatch.queries import (
    audits_sql,
    dimensions_sql,
    fraud_sql,
    history_sql,
    investigation_sql,
    load_steps_sql,
    loads_sql,
    maintenance_sql,
    report_steps_sql,
    streams_sql,
)
from tillwatch.queries.index import available_queries

QUERIES = available_queries()

REFERENCE_SQL = {
    "clean_transactions": loads_sql.CLEAN_TRANSACTIONS,
    "append_staged_facts": loads_sql.FACTS_AFTER_APPEND,
    "constraint_check": audits_sql.CONSTRAINT_VIOLATIONS,
    "day_readiness": audits_sql.DAY_READINESS,
    "branch_delivery_gaps": audits_sql.DELIVERY_GAPS,
    "load_reconciliation": audits_sql.LOAD_CONTROL_TOTALS,
    "orphan_audit": audits_sql.ORPHAN_COUNTS,
    "duplicate_transactions": audits_sql.DUPLICATE_TRANSACTIONS,
    "terminal_history": history_sql.TERMINAL_HISTORY,
    "terminal_current": history_sql.TERMINAL_CURRENT,
    "terminal_snapshot_diff": history_sql.TERMINAL_SNAPSHOT_DIFF,
    "terminal_change_counts": history_sql.TERMINAL_CHANGE_COUNTS,
    "terminals_as_of": history_sql.TERMINALS_AS_OF,
    "late_snapshot_replay": history_sql.LATE_SNAPSHOT_CORRECTIONS,
    "history_export": history_sql.EXPORTED_HISTORY,
    "blacklist_intervals": history_sql.BLACKLIST_INTERVALS,
    "blacklist_audit_log": history_sql.BLACKLIST_AUDIT_LOG,
    "blacklist_change_counts": history_sql.BLACKLIST_CHANGE_COUNTS,
    "dimension_load": dimensions_sql.DIMENSION_PROFILE,
    "dimension_history": dimensions_sql.DIMENSION_HISTORY,
    "dimension_refresh": dimensions_sql.CURRENT_DIMENSIONS,
    "card_owner_timeline": dimensions_sql.CARD_OWNER_TIMELINE,
    "card_block_periods": dimensions_sql.CARD_BLOCK_PERIODS,
    "warehouse_retention": maintenance_sql.STORAGE_TIER_COUNTS,
    "cold_day_restore": maintenance_sql.ROWS_AFTER_RESTORE,
    "fraud_report": fraud_sql.FRAUD_REPORT,
    "report_catch_up": fraud_sql.PENDING_FINDINGS,
    "late_day_backfill": fraud_sql.BACKFILLED_FINDINGS,
    "finding_evidence": fraud_sql.FINDING_EVIDENCE,
    "load_rollback": maintenance_sql.DAYS_AFTER_ROLLBACK,
    "fraud_expired_passport": fraud_sql.EXPIRED_PASSPORT,
    "fraud_blacklisted_passport": fraud_sql.BLACKLISTED_PASSPORT,
    "fraud_invalid_contract": fraud_sql.INVALID_CONTRACT,
    "fraud_different_cities": fraud_sql.DIFFERENT_CITIES,
    "fraud_amount_guessing": fraud_sql.AMOUNT_GUESSING,
    "fraud_across_midnight": fraud_sql.ACROSS_MIDNIGHT,
    "fraud_cities_by_client": fraud_sql.CITIES_BY_CLIENT,
    "guessing_chains": fraud_sql.GUESSING_CHAINS,
    "fraud_contract_as_of": fraud_sql.CONTRACT_AS_OF,
    "rule_threshold_sweep": fraud_sql.THRESHOLD_SWEEP,
    "blacklisted_clients": investigation_sql.BLACKLISTED_CLIENTS,
    "blacklist_notice_gap": investigation_sql.BLACKLIST_NOTICE_GAPS,
    "expiring_documents": investigation_sql.EXPIRING_DOCUMENTS,
    "card_velocity": investigation_sql.CARD_VELOCITY,
    "turnover_rollup": investigation_sql.TURNOVER_ROLLUP,
    "fraud_summary": investigation_sql.FRAUD_SUMMARY,
    "repeat_offenders": investigation_sql.REPEAT_OFFENDERS,
    "terminal_hotspots": investigation_sql.TERMINAL_HOTSPOTS,
    "compromised_terminals": investigation_sql.COMPROMISED_TERMINALS,
    "rule_precision": investigation_sql.RULE_PRECISION,
    "client_identity_groups": investigation_sql.CLIENT_IDENTITY_GROUPS,
    "guessing_rings": investigation_sql.GUESSING_RINGS,
    "blacklist_link_distance": investigation_sql.BLACKLIST_LINK_DISTANCE,
    "card_risk_propagation": investigation_sql.CARD_RISK_SCORES,
    "stream_terminal_merge": history_sql.TERMINAL_HISTORY,
    "stream_blacklist_merge": history_sql.BLACKLIST_INTERVALS,
    "stream_fraud_mart": streams_sql.COMPLETE_DAY_FINDINGS,
    "stream_document_alerts": streams_sql.DOCUMENT_ALERTS,
    "stream_city_alerts": streams_sql.CITY_ALERTS,
    "stream_guessing_alerts": streams_sql.GUESSING_ALERTS,
    "stream_fact_dedupe": streams_sql.UNIQUE_FACTS,
    "stream_reject_spikes": streams_sql.REJECT_SPIKES,
    "file_discovery": load_steps_sql.LISTED_FILES,
    "table_scan": load_steps_sql.STORED_FACTS,
    "fact_append": load_steps_sql.FACTS_BY_DAY,
    "idempotent_load": history_sql.TERMINAL_CURRENT,
    "rename_columns": load_steps_sql.RENAMED_ROWS,
    "active_rows": load_steps_sql.OPEN_ENTRIES,
    "audit_defaults": load_steps_sql.AUDITED_VERSIONS,
    "surrogate_key": load_steps_sql.VERSION_IDS,
    "batch_max_date": load_steps_sql.LIST_MONTHS,
    "first_row_per_key": load_steps_sql.DEDUPLICATED_TERMINALS,
    "deleted_keys": load_steps_sql.DELETED_TERMINALS,
    "new_keys": load_steps_sql.NEW_TERMINALS,
    "surviving_keys": load_steps_sql.SURVIVING_TERMINALS,
    "row_changed": load_steps_sql.CHANGED_TERMINALS,
    "parse_amount": load_steps_sql.PARSED_AMOUNTS,
    "parse_dmy_date": load_steps_sql.PARSED_ENTRY_DATES,
    "format_iso_date": load_steps_sql.FORMATTED_ENTRY_DATES,
    "normalize_passport": load_steps_sql.PASSPORT_KEYS,
    "parse_file_name": load_steps_sql.PARSED_FILE_NAMES,
    "timestamp_casts": load_steps_sql.PARSED_TIMES,
    "blacklist_upsert": load_steps_sql.UPSERTED_ENTRIES,
    "blacklist_soft_delete": load_steps_sql.REMOVED_ENTRIES,
    "blacklist_month_expiry": load_steps_sql.EXPIRED_ENTRIES,
    "report_high_water_mark": report_steps_sql.PROGRESS,
    "complete_days": report_steps_sql.COMPLETE_DAYS,
    "pending_days": report_steps_sql.PENDING_DAYS,
    "run_clock": report_steps_sql.RUN_STAMPS,
    "day_slice": report_steps_sql.PENDING_OPERATIONS,
    "result_filter": report_steps_sql.DECIDED_OPERATIONS,
    "full_name": report_steps_sql.FULL_NAMES,
    "owner_join": report_steps_sql.OWNED_OPERATIONS,
    "expiry_predicate": report_steps_sql.EXPIRY_FLAGS,
    "terminal_asof_join": report_steps_sql.OPERATIONS_WITH_TERMINALS,
    "month_bounds": report_steps_sql.ENTRY_MONTHS,
    "blacklist_month_slice": report_steps_sql.ENTRIES_OF_MONTH,
    "blacklist_left_join": report_steps_sql.CLIENT_ENTRIES,
    "blacklist_interval_join": report_steps_sql.BLACKLISTED_OPERATIONS,
    "lag_city": report_steps_sql.PREVIOUS_CITIES,
    "lag_attempts": report_steps_sql.PREVIOUS_ATTEMPTS,
    "interval_bound": report_steps_sql.ATTEMPTS_IN_TIME,
    "union_findings": report_steps_sql.RULE_HITS,
    "finding_projection": report_steps_sql.LABELLED_HITS,
    "dedupe_findings": report_steps_sql.FINDINGS,
    "report_order": report_steps_sql.ORDERED_FINDINGS,
}

# End-to-end queries already exercise the individual steps, so the edge-case tests can skip those.
END_TO_END_QUERIES = [
    name for name in REFERENCE_SQL if not QUERIES[name].__module__.endswith("_steps")
]


def assert_query_matches_sql(side_by_side, request, spark, data_dir, name):
    actual = side_by_side(
        request.node, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )
    assert_tables_equal(actual, run_sql(REFERENCE_SQL[name], data_dir))
    return actual


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crowded"), generate_bank_tables(seed=1)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(side_by_side, request, spark, data_folder, name):
    assert assert_query_matches_sql(
        side_by_side, request, spark, str(data_folder / "sf0.01"), name
    ).num_rows


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_empty_tables(side_by_side, request, spark, empty_folder, name):
    assert_query_matches_sql(side_by_side, request, spark, empty_folder, name)


@pytest.mark.parametrize(
    "name", [*END_TO_END_QUERIES, "lag_city", "lag_attempts", "interval_bound"]
)
def test_matches_sql_with_key_collisions_in_split_groups(
    side_by_side, request, tight_spark, crowded_folder, name
):
    assert assert_query_matches_sql(
        side_by_side, request, tight_spark, crowded_folder, name
    ).num_rows
