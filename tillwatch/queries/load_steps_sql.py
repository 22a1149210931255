"""DuckDB reference queries that independently verify the individual loader steps."""

from tillwatch.queries.history_sql import (
    BLACKLIST,
    BLACKLIST_ENTRIES,
    DAILY_TERMINALS,
    TERMINAL_VERSIONS,
)
from tillwatch.queries.loads_sql import TYPED_ROWS

LISTED_FILES = """
SELECT file_id, branch, file_name, arrived_at, octet_length(file_bytes) AS size
FROM landing_files"""

PARSED_FILE_NAMES = r"""
WITH dated AS (
    SELECT file_id, file_name,
        CASE WHEN regexp_full_match(file_name,
                'transactions_?\d{8}\.txt|(terminals|passport_blacklist)_?\d{8}\.xlsx')
              AND file_name NOT LIKE '%0000.%'
             THEN try_strptime(regexp_extract(file_name, '\d{8}'), '%d%m%Y')::DATE END AS file_date
    FROM landing_files)
SELECT file_id, file_name,
    CASE WHEN file_date IS NOT NULL THEN regexp_extract(file_name, '^[a-z_]*[a-z]') END
        AS category_type,
    file_date
FROM dated"""

STORED_FACTS = "FROM card_transactions"

FACTS_BY_DAY = "SELECT *, trans_date::DATE AS trans_day FROM card_transactions"

RENAMED_ROWS = """
SELECT * RENAME (transaction_id AS trans_id, transaction_date AS trans_date, amount AS amt)
FROM staged_transactions"""

PARSED_AMOUNTS = f"WITH {TYPED_ROWS} SELECT row_id, amount, amt FROM typed"

PARSED_TIMES = f"""
WITH {TYPED_ROWS}
SELECT row_id, transaction_date, trans_date, trans_date::DATE AS trans_day FROM typed"""

PARSED_ENTRY_DATES = (
    f"WITH {BLACKLIST_ENTRIES} SELECT row_id, entry_date, received_dt FROM entries"
)

FORMATTED_ENTRY_DATES = f"""
WITH {BLACKLIST_ENTRIES} SELECT row_id, received_dt::VARCHAR AS spelled FROM entries"""

PASSPORT_KEYS = (
    f"WITH {BLACKLIST_ENTRIES} SELECT row_id, passport, passport_num FROM entries"
)

LIST_MONTHS = (
    f"WITH {BLACKLIST_ENTRIES} SELECT file_date, max_entry_dt, month_start FROM lists"
)

UPSERTED_ENTRIES = f"""
WITH RECURSIVE {BLACKLIST}
SELECT file_date, passport_num, arrival AS reason, open_row[1] AS listed_on,
    open_row[2] AS received_dt, open_row[3] AS starts_on, NULL::DATE AS ends_on
FROM states JOIN lists USING (step) WHERE arrival IS NOT NULL"""

_CLOSED_ENTRIES = f"""
WITH RECURSIVE {BLACKLIST}
SELECT file_date, passport_num, departure AS reason, closed_row[1] AS listed_on,
    closed_row[2] AS received_dt, closed_row[3] AS starts_on, last_end AS ends_on
FROM states JOIN lists USING (step)"""

REMOVED_ENTRIES = f"{_CLOSED_ENTRIES} WHERE departure = 'removed'"

EXPIRED_ENTRIES = f"{_CLOSED_ENTRIES} WHERE departure = 'expired'"

OPEN_ENTRIES = f"WITH RECURSIVE {BLACKLIST} FROM blacklist WHERE effective_to IS NULL"

DEDUPLICATED_TERMINALS = f"""
WITH {DAILY_TERMINALS} SELECT terminal_id, * EXCLUDE (terminal_id) FROM daily_terminals"""

_LATEST_TWO_SNAPSHOTS = f"""{DAILY_TERMINALS},
earlier(terminal_id, old_type, old_city, old_address) AS (
    SELECT * EXCLUDE (file_date) FROM daily_terminals
    WHERE file_date = (SELECT max(day_before) FROM snapshot_days)),
latest(terminal_id, new_type, new_city, new_address) AS (
    SELECT * EXCLUDE (file_date) FROM daily_terminals
    WHERE file_date = (SELECT max(file_date) FROM snapshot_days))"""

NEW_TERMINALS = (
    f"WITH {_LATEST_TWO_SNAPSHOTS} FROM latest ANTI JOIN earlier USING (terminal_id)"
)

DELETED_TERMINALS = (
    f"WITH {_LATEST_TWO_SNAPSHOTS} FROM earlier ANTI JOIN latest USING (terminal_id)"
)

SURVIVING_TERMINALS = f"""
WITH {_LATEST_TWO_SNAPSHOTS} SELECT terminal_id FROM earlier INTERSECT SELECT terminal_id FROM latest"""

CHANGED_TERMINALS = f"""
WITH {_LATEST_TWO_SNAPSHOTS}
SELECT terminal_id,
    [old_type, old_city, old_address] IS DISTINCT FROM [new_type, new_city, new_address]
        AS is_changed
FROM earlier JOIN latest USING (terminal_id)"""

AUDITED_VERSIONS = f"""
WITH {TERMINAL_VERSIONS}
SELECT * REPLACE (coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59') AS valid_to),
    sha256(to_json([terminal_id, valid_from::VARCHAR])::VARCHAR) AS history_id,
    valid_from::DATE AS date_receipt_values, TIMESTAMP '2024-03-06 06:30:00' AS changed_at
FROM history"""

VERSION_IDS = f"SELECT history_id, terminal_id, valid_from FROM ({AUDITED_VERSIONS})"
