"""DuckDB reference queries that independently verify the published tables."""

from tillwatch.queries.fraud_sql import LOCATED_OPERATIONS, OWNERS, REPORT

ENRICHED_TRANSACTIONS = f"""
WITH {LOCATED_OPERATIONS}, {OWNERS}
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, account, client_id,
    passport, fio, phone, terminal_type, terminal_city
FROM located
JOIN (SELECT DISTINCT * EXCLUDE (valid_to, passport_valid_to) FROM owners) USING (card_num)"""

EXPORTED_REPORT = f"""
WITH {REPORT}
SELECT report_period,
    row_number() OVER (PARTITION BY report_period ORDER BY passport, event_dt, event_type)
        AS line_no,
    event_dt, passport, fio, phone, event_type
FROM findings"""


def _hmac_sql(expr: str) -> str:
    """Build SQL that computes the HMAC-SHA-256 of ``expr`` from SHA-256, using the demo secret."""
    key = b"demo-secret".ljust(64, b"\0")
    inner, outer = (
        bytes(byte ^ padding for byte in key).hex() for padding in (0x36, 0x5C)
    )
    digest = (
        f"sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || encode({expr}))))"
    )
    return f"if({expr} = '', '', {digest})"


_DATES = "create_dt::VARCHAR, update_dt::VARCHAR"
_SHEET_ROW = "row_id::VARCHAR, load_id::VARCHAR, file_date::VARCHAR"

MASKED_ROWS = f"""
SELECT 'card_transactions' AS table_name,
    [trans_id, strftime(trans_date, '%Y-%m-%d %H:%M:%S'), {_hmac_sql("card_num")}, oper_type,
     amt::VARCHAR, oper_result, terminal, load_id::VARCHAR] AS cells
FROM card_transactions
UNION ALL
SELECT 'cards', [{_hmac_sql("card_num")}, {_hmac_sql("account")}, {_DATES}] FROM cards
UNION ALL
SELECT 'accounts', [{_hmac_sql("account")}, valid_to::VARCHAR, {_hmac_sql("client")}, {_DATES}]
FROM accounts
UNION ALL
SELECT 'bank_clients',
    [{_hmac_sql("client_id")}, {_hmac_sql("last_name")}, {_hmac_sql("first_name")}, {_hmac_sql("patronymic")},
     NULL, {_hmac_sql("replace(passport_num, ' ', '')")}, passport_valid_to::VARCHAR,
     {_hmac_sql("phone")}, {_DATES}]
FROM bank_clients
UNION ALL
SELECT 'terminal_snapshots',
    [{_SHEET_ROW}, terminal_id, terminal_type, terminal_city, terminal_address]
FROM terminal_snapshots
UNION ALL
SELECT 'blacklist_snapshots', [{_SHEET_ROW}, entry_date, {_hmac_sql("replace(passport, ' ', '')")}]
FROM blacklist_snapshots"""
