"""DuckDB reference SQL for independently validating the terminal and blacklist queries.

The blacklist SQL follows the definition directly: a recursive CTE applies each snapshot in order.
"""

DAILY_TERMINALS = """
snapshot_days AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS day_before
    FROM terminal_snapshots GROUP BY file_date),
daily_terminals AS (
    SELECT file_date, terminal_id, terminal_type, terminal_city, terminal_address
    FROM terminal_snapshots WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, terminal_id ORDER BY row_id) = 1)"""


def _build_history_ctes(days_table: str, cte_name: str) -> str:
    """Build CTEs that diff each snapshot in ``days_table`` against the previous one."""
    return f"""
{cte_name}_pairs AS (
    SELECT file_date, terminal_id, was, now,
        CASE WHEN was IS NULL THEN 'INS' WHEN now IS NULL THEN 'DEL'
             WHEN was IS DISTINCT FROM now THEN 'UP' END AS operation_type
    FROM (SELECT d.file_date, terminal_id, [terminal_type, terminal_city, terminal_address] AS was
          FROM {days_table} d JOIN daily_terminals t ON t.file_date = d.day_before)
    FULL JOIN (SELECT file_date, terminal_id,
                   [terminal_type, terminal_city, terminal_address] AS now
               FROM {days_table} JOIN daily_terminals USING (file_date)) USING (file_date, terminal_id)),
{cte_name} AS (
    SELECT terminal_id, coalesce(now, was)[1] AS terminal_type,
        coalesce(now, was)[2] AS terminal_city, coalesce(now, was)[3] AS terminal_address,
        operation_type, file_date::TIMESTAMP AS valid_from,
        lead(file_date::TIMESTAMP) OVER (PARTITION BY terminal_id ORDER BY file_date) AS valid_to
    FROM {cte_name}_pairs WHERE operation_type IS NOT NULL)"""


TERMINAL_VERSIONS = (
    f"{DAILY_TERMINALS}, {_build_history_ctes('snapshot_days', 'history')}"
)

TERMINAL_HISTORY = f"WITH {TERMINAL_VERSIONS} SELECT * FROM history"

TERMINAL_CURRENT = f"""
WITH {TERMINAL_VERSIONS},
opened AS (
    SELECT terminal_id, max(valid_from)::DATE AS opened_on
    FROM history WHERE operation_type = 'INS' GROUP BY ALL)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, opened_on + 1 AS create_dt,
    valid_from::DATE + 1 AS update_dt, opened_on AS date_receipt_values
FROM history JOIN opened USING (terminal_id) WHERE valid_to IS NULL AND operation_type <> 'DEL'"""

TERMINAL_SNAPSHOT_DIFF = f"""
WITH {TERMINAL_VERSIONS}
SELECT terminal_id,
    CASE operation_type WHEN 'INS' THEN 'new' WHEN 'DEL' THEN 'deleted' WHEN 'UP' THEN 'changed'
        ELSE 'unchanged' END AS status,
    was[1] AS old_type, was[2] AS old_city, was[3] AS old_address,
    now[1] AS new_type, now[2] AS new_city, now[3] AS new_address,
    list_filter(['terminal_type', 'terminal_city', 'terminal_address'],
        lambda name, i: operation_type = 'UP' AND was[i] IS DISTINCT FROM now[i]) AS changed_columns
FROM history_pairs WHERE file_date = (SELECT max(file_date) FROM snapshot_days)"""

TERMINAL_CHANGE_COUNTS = f"""
WITH {TERMINAL_VERSIONS},
delivered AS (
    SELECT file_date, count(*) AS rows_read, count(*) - count(terminal_id) AS null_keys,
        count(terminal_id) - count(DISTINCT terminal_id) AS repeats
    FROM terminal_snapshots GROUP BY ALL)
SELECT file_date, rows_read, null_keys, repeats,
    count(*) FILTER (operation_type = 'INS') AS inserted,
    count(*) FILTER (operation_type = 'UP') AS updated,
    count(*) FILTER (operation_type = 'DEL') AS deleted,
    count(terminal_id) FILTER (operation_type IS NULL) AS unchanged,
    count(*) FILTER (operation_type = 'UP' AND was[2] IS DISTINCT FROM now[2]) AS moved
FROM delivered LEFT JOIN history_pairs USING (file_date) GROUP BY ALL"""

TERMINALS_AS_OF = f"""
WITH {DAILY_TERMINALS},
calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM snapshot_days)
SELECT as_of, terminal_city, terminal_type, count(*) AS terminals
FROM calendar ASOF JOIN snapshot_days ON as_of >= file_date JOIN daily_terminals USING (file_date)
GROUP BY ALL"""

LATE_SNAPSHOT_CORRECTIONS = f"""
WITH {TERMINAL_VERSIONS},
arrivals AS (
    SELECT file_date, min(process_dt) AS arrived
    FROM terminal_snapshots LEFT JOIN load_registry USING (load_id) GROUP BY ALL),
timely_days AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS day_before FROM arrivals a
    WHERE NOT EXISTS (FROM arrivals b WHERE b.file_date > a.file_date AND b.arrived < a.arrived)),
{_build_history_ctes("timely_days", "earlier")}
SELECT n.*, CASE WHEN o.terminal_id IS NULL THEN 'added' ELSE 'changed' END AS correction
FROM (FROM history EXCEPT FROM earlier) n LEFT JOIN earlier o USING (terminal_id, valid_from)
UNION ALL
SELECT *, 'removed' FROM earlier ANTI JOIN history USING (terminal_id, valid_from)"""

EXPORTED_HISTORY = f"""
WITH {TERMINAL_VERSIONS}
SELECT sha256(to_json([terminal_id, valid_from::VARCHAR])::VARCHAR) AS history_id,
    * REPLACE (valid_from::VARCHAR AS valid_from,
               coalesce(valid_to::VARCHAR, '9999-12-31 23:59:59') AS valid_to),
    valid_from::DATE::VARCHAR AS date_receipt_values, '2024-03-06 06:30:00' AS changed_at
FROM history"""

BLACKLIST_ENTRIES = r"""
entries AS (
    SELECT *, nullif(replace(passport, ' ', ''), '') AS passport_num,
        CASE WHEN regexp_full_match(entry_date, '\d\d?\.\d\d?\.\d{4}')
              AND entry_date NOT LIKE '%0000'
             THEN try_strptime(entry_date, '%d.%m.%Y')::DATE END AS received_dt
    FROM blacklist_snapshots),
lists AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS step, count(*) AS rows_read,
        count(*) FILTER (passport_num IS NULL OR received_dt IS NULL) AS rows_refused,
        max(received_dt) FILTER (passport_num IS NOT NULL) AS max_entry_dt,
        date_trunc('month', coalesce(max_entry_dt, file_date))::DATE AS month_start
    FROM entries GROUP BY file_date)"""

# Each state holds a passport's open row after a snapshot and the row that snapshot closed, if any.
BLACKLIST = f"""{BLACKLIST_ENTRIES},
listed AS (
    SELECT step, passport_num, arg_min(received_dt, row_id) AS received_dt
    FROM entries JOIN lists USING (file_date)
    WHERE passport_num IS NOT NULL AND received_dt >= month_start GROUP BY ALL),
states(step, passport_num, open_row, closed_row, last_end, departure, arrival) AS (
    SELECT DISTINCT 0::BIGINT, passport_num, NULL::DATE[], NULL::DATE[], NULL::DATE,
        NULL::VARCHAR, NULL::VARCHAR
    FROM listed
    UNION ALL
    SELECT step, passport_num,
        CASE WHEN arrival = 'listed' THEN [file_date, received_dt, greatest(received_dt, new_end)]
             WHEN received_dt IS NOT NULL THEN [open_row[1], received_dt, open_row[3]] END,
        CASE WHEN leaving IS NOT NULL THEN open_row END, new_end, leaving, arrival
    FROM (
        SELECT l.step, l.file_date, s.passport_num, s.open_row, e.received_dt,
            CASE WHEN s.open_row[2] < l.month_start THEN 'expired'
                 WHEN s.open_row IS NOT NULL AND e.received_dt IS NULL THEN 'removed'
                 END AS leaving,
            CASE leaving WHEN 'expired' THEN l.month_start WHEN 'removed' THEN l.file_date
                ELSE s.last_end END AS new_end,
            CASE WHEN e.received_dt IS NULL THEN NULL
                 WHEN s.open_row IS NULL OR leaving IS NOT NULL THEN 'listed'
                 WHEN s.open_row[2] <> e.received_dt THEN 'corrected' END AS arrival
        FROM states s JOIN lists l ON l.step = s.step + 1
        LEFT JOIN listed e ON e.step = l.step AND e.passport_num = s.passport_num)),
blacklist AS (
    SELECT passport_num, closed_row[1] AS listed_on, closed_row[2] AS received_dt,
        closed_row[3]::TIMESTAMP AS effective_from, last_end::TIMESTAMP AS effective_to,
        departure = 'removed' AS deleted_flg
    FROM states WHERE departure IS NOT NULL
    UNION ALL
    SELECT passport_num, open_row[1], open_row[2], open_row[3]::TIMESTAMP, NULL, false
    FROM states WHERE open_row IS NOT NULL AND step = (SELECT max(step) FROM lists)),
blacklist_events AS (
    SELECT passport_num, closed_row[2] AS received_dt, 'DEL' AS operation_type,
        departure AS reason, step
    FROM states WHERE departure IS NOT NULL
    UNION ALL
    SELECT passport_num, open_row[2], if(arrival = 'listed', 'INS', 'UP'), arrival, step
    FROM states WHERE arrival IS NOT NULL)"""

BLACKLIST_INTERVALS = f"WITH RECURSIVE {BLACKLIST} SELECT * FROM blacklist"

BLACKLIST_AUDIT_LOG = f"""
WITH RECURSIVE {BLACKLIST}
SELECT passport_num, received_dt, operation_type, reason, file_date::TIMESTAMP AS valid_from,
    lead(file_date::TIMESTAMP) OVER (PARTITION BY passport_num ORDER BY step, operation_type)
        AS valid_to
FROM blacklist_events JOIN lists USING (step)"""

BLACKLIST_CHANGE_COUNTS = f"""
WITH RECURSIVE {BLACKLIST},
left_open AS (SELECT step, count(open_row) AS open_rows FROM states GROUP BY ALL)
SELECT file_date, rows_read, rows_refused, max_entry_dt, month_start,
    count(*) FILTER (reason = 'listed') AS inserted,
    count(*) FILTER (reason = 'corrected') AS corrected,
    count(*) FILTER (reason = 'removed') AS removed,
    count(*) FILTER (reason = 'expired') AS expired, coalesce(max(open_rows), 0) AS open_rows
FROM lists LEFT JOIN left_open USING (step) LEFT JOIN blacklist_events USING (step) GROUP BY ALL"""
