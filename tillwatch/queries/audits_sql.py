"""DuckDB SQL versions of the delivery and load audits, used as an independent cross-check."""

from tillwatch.queries.fraud_sql import LOCATED_OPERATIONS
from tillwatch.queries.history_sql import BLACKLIST_ENTRIES
from tillwatch.queries.loads_sql import TYPED_ROWS

CONSTRAINT_VIOLATIONS = f"""
WITH {TYPED_ROWS}, {BLACKLIST_ENTRIES},
cells AS (
    SELECT 'staged_transactions' AS table_name, row_id, name, value FROM staged_transactions
    UNPIVOT (value FOR name IN (transaction_id, card_num, oper_type, oper_result, terminal))
    UNION ALL
    SELECT 'terminal_snapshots', row_id, name, value FROM terminal_snapshots
    UNPIVOT (value FOR name IN (terminal_id, terminal_type, terminal_city, terminal_address))
    UNION ALL
    SELECT 'blacklist_snapshots', row_id, 'passport', passport_num FROM entries)
SELECT table_name, row_id, name AS column_name, 'too_long' AS violation
FROM cells WHERE length(value) > if(name = 'terminal_address', 500, 256)
UNION ALL SELECT 'terminal_snapshots', row_id, 'terminal_id', 'missing'
FROM terminal_snapshots WHERE terminal_id IS NULL
UNION ALL SELECT 'blacklist_snapshots', row_id, 'passport', 'missing'
FROM entries WHERE passport_num IS NULL
UNION ALL SELECT 'blacklist_snapshots', row_id, 'entry_date', 'bad_date'
FROM entries WHERE received_dt IS NULL
UNION ALL SELECT 'staged_transactions', row_id, 'transaction_date', 'bad_date'
FROM typed WHERE trans_date IS NULL
UNION ALL SELECT 'load_registry', load_id, 'category_type', 'not_allowed'
FROM load_registry WHERE category_type NOT IN ('transactions', 'terminals', 'passport_blacklist')"""

DAY_READINESS = """
WITH feeds AS (
    SELECT file_create_dt AS file_date, category_type, count(*) AS loads,
        min(process_dt) AS first_load, ['passport_blacklist', 'terminals', 'transactions'] AS wanted
    FROM load_registry GROUP BY file_create_dt, category_type),
days AS (
    SELECT file_date, sum(loads)::BIGINT AS loads, list(category_type) AS present, wanted,
        max(first_load) FILTER (list_contains(wanted, category_type)) AS last_feed,
        (SELECT max(process_dt) FROM report_runs WHERE report_period = file_date) AS reported_at
    FROM feeds GROUP BY file_date, wanted)
SELECT file_date, loads,
    list_filter(wanted, lambda feed: NOT list_contains(present, feed)) AS missing_feeds,
    CASE WHEN list_has_all(present, wanted) THEN last_feed END AS completed_at, reported_at,
    CASE WHEN reported_at IS NOT NULL THEN 'reported' WHEN completed_at IS NOT NULL THEN 'pending'
        ELSE 'incomplete' END AS status,
    reported_at IS NULL AND EXISTS (FROM report_runs WHERE report_period > file_date) AS overtaken
FROM days"""

DELIVERY_GAPS = """
WITH latest AS (SELECT max(file_create_dt) FROM load_registry),
missing AS (
    SELECT branch, category_type,
        unnest(generate_series(min(file_create_dt), (FROM latest), INTERVAL 1 DAY))::DATE AS day
    FROM load_registry GROUP BY branch, category_type
    EXCEPT SELECT branch, category_type, file_create_dt FROM load_registry),
runs AS (
    SELECT *,
        day - (row_number() OVER (PARTITION BY branch, category_type ORDER BY day))::INT AS run
    FROM missing)
SELECT branch, category_type, min(day) AS first_missing, max(day) AS last_missing,
    max(day) = (FROM latest) AS still_missing
FROM runs GROUP BY branch, category_type, run"""

LOAD_CONTROL_TOTALS = """
WITH loaded AS (
    SELECT load_id, amt, trans_date::DATE AS trans_day FROM card_transactions
    UNION ALL BY NAME SELECT load_id FROM terminal_snapshots
    UNION ALL BY NAME SELECT load_id FROM blacklist_snapshots),
loads AS (
    SELECT *, row_number() OVER (PARTITION BY branch, file_name ORDER BY process_dt, load_id) > 1
        AS is_repeat
    FROM load_registry)
SELECT r.load_id, category_type, file_create_dt, count(l.load_id) AS row_count,
    sum(amt)::DECIMAL(28, 2) AS total_amt,
    count(*) FILTER (trans_day < file_create_dt) AS late_rows,
    greatest(max(file_create_dt - trans_day), 0)::INT AS max_days_late, is_repeat
FROM loads r LEFT JOIN loaded l ON l.load_id = r.load_id GROUP BY ALL"""

ORPHAN_COUNTS = f"""
WITH {LOCATED_OPERATIONS},
reached AS (
    SELECT trans_date, terminal_id,
        EXISTS (FROM cards c WHERE c.card_num = o.card_num) AS has_card,
        EXISTS (FROM cards c JOIN accounts USING (account) WHERE c.card_num = o.card_num)
            AS has_account,
        EXISTS (FROM cards c JOIN accounts USING (account) JOIN bank_clients ON client = client_id
                WHERE c.card_num = o.card_num) AS has_client
    FROM located o)
SELECT trans_date::DATE AS trans_day, count(*) AS operations,
    count(*) FILTER (NOT has_card) AS no_card,
    count(*) FILTER (has_card AND NOT has_account) AS no_account,
    count(*) FILTER (has_account AND NOT has_client) AS no_client,
    count(*) FILTER (terminal_id IS NULL) AS no_terminal
FROM reached GROUP BY ALL"""

DUPLICATE_TRANSACTIONS = """
WITH ids AS (
    SELECT trans_id, count(*) AS copies, count(DISTINCT load_id) AS loads, sum(amt) AS gross
    FROM card_transactions GROUP BY ALL),
contents AS (
    SELECT trans_id, count(*) AS versions, sum(amt) AS net
    FROM (SELECT DISTINCT * EXCLUDE (load_id) FROM card_transactions) GROUP BY ALL)
SELECT trans_id, copies, loads, versions,
    CASE WHEN versions > 1 THEN 'conflict' WHEN loads > 1 THEN 'redelivered'
        ELSE 'repeated_in_file' END AS kind,
    coalesce(gross - net, 0)::DECIMAL(28, 2) AS excess_amt
FROM ids JOIN contents USING (trans_id) WHERE copies > 1"""
