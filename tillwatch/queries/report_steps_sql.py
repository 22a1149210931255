"""DuckDB reference queries for independently validating the intermediate report steps."""

from tillwatch.queries.audits_sql import DAY_READINESS
from tillwatch.queries.fraud_sql import (
    LOCATED_OPERATIONS,
    OWNERS,
    CARD_DAY_PARTITION,
    REPORT,
)
from tillwatch.queries.history_sql import BLACKLIST

COMPLETE_DAYS = f"""
SELECT file_date, loads, completed_at FROM ({DAY_READINESS}) WHERE completed_at IS NOT NULL"""

PENDING_DAYS = f"{COMPLETE_DAYS} AND status = 'pending'"

PROGRESS = f"""
SELECT (SELECT max(report_period) FROM report_runs) AS last_reported,
    max(file_date) AS last_complete
FROM ({COMPLETE_DAYS})"""

RUN_STAMPS = f"""
SELECT file_date AS report_period, TIMESTAMP '2024-03-06 06:30:00' AS process_dt,
    DATE '2024-03-06' AS report_dt
FROM ({PENDING_DAYS})"""

PENDING_OPERATIONS = f"""
FROM card_transactions WHERE trans_date::DATE IN (SELECT file_date FROM ({PENDING_DAYS}))"""

DECIDED_OPERATIONS = "FROM card_transactions WHERE oper_result IN ('SUCCESS', 'REJECT')"

FULL_NAMES = """
SELECT client_id, concat(last_name, ' ', first_name, ' ', patronymic) AS fio FROM bank_clients"""

OWNED_OPERATIONS = f"""
WITH {OWNERS}
SELECT trans_id, trans_date, card_num, account, client_id FROM card_transactions
JOIN (SELECT DISTINCT card_num, account, client_id FROM owners) USING (card_num)"""

EXPIRY_FLAGS = f"""
WITH {OWNERS}
SELECT trans_id, trans_date, card_num,
    EXISTS (FROM owners o WHERE o.card_num = t.card_num AND passport_valid_to < trans_date)
        AS passport_expired,
    EXISTS (FROM owners o WHERE o.card_num = t.card_num AND valid_to < trans_date) AS contract_ended
FROM card_transactions t SEMI JOIN owners USING (card_num)"""

OPERATIONS_WITH_TERMINALS = f"""
WITH {LOCATED_OPERATIONS}
SELECT trans_id, trans_date, card_num, terminal, terminal_type, terminal_city
FROM located WHERE terminal_id IS NOT NULL"""

ENTRY_MONTHS = f"""
WITH RECURSIVE {BLACKLIST}
SELECT passport_num, listed_on, date_trunc('month', received_dt)::DATE AS first_day,
    last_day(received_dt) AS last_day
FROM blacklist"""

ENTRIES_OF_MONTH = f"""
WITH RECURSIVE {BLACKLIST}
FROM blacklist WHERE received_dt BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"""

CLIENT_ENTRIES = f"""
WITH RECURSIVE {BLACKLIST}
SELECT client_id, c.passport_num AS passport, b.*
FROM bank_clients c LEFT JOIN blacklist b ON b.passport_num = replace(c.passport_num, ' ', '')"""

BLACKLISTED_OPERATIONS = f"""
WITH {REPORT} SELECT DISTINCT trans_id, event_dt, card_num FROM blacklisted_passport"""

PREVIOUS_CITIES = f"""
WITH {LOCATED_OPERATIONS}
SELECT *, lag(city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_dt
FROM (SELECT trans_id, trans_date, card_num, terminal_city AS city FROM located
      WHERE card_num IS NOT NULL AND terminal_id IS NOT NULL)
WINDOW w AS (PARTITION BY {CARD_DAY_PARTITION} ORDER BY trans_date, trans_id, city)"""

PREVIOUS_ATTEMPTS = f"""
SELECT *, lag(trans_date) OVER w AS trans_date_1, lag(oper_result) OVER w AS oper_result_1,
    lag(amt) OVER w AS amt_1, lag(trans_date, 2) OVER w AS trans_date_2,
    lag(oper_result, 2) OVER w AS oper_result_2, lag(amt, 2) OVER w AS amt_2
FROM (SELECT trans_id, trans_date, card_num, oper_result, amt
      {DECIDED_OPERATIONS} AND card_num IS NOT NULL AND trans_date IS NOT NULL)
WINDOW w AS (PARTITION BY {CARD_DAY_PARTITION} ORDER BY trans_date, trans_id, oper_result, amt)"""

ATTEMPTS_IN_TIME = f"""
SELECT trans_id, trans_date, card_num, trans_date_2,
    epoch(trans_date - trans_date_2) <= 1200 AS in_time
FROM ({PREVIOUS_ATTEMPTS})"""

RULE_HITS = f"WITH {REPORT} FROM hits"

LABELLED_HITS = f"WITH {REPORT} FROM labelled_hits"

FINDINGS = f"WITH {REPORT} SELECT * EXCLUDE (report_dt) FROM findings"

ORDERED_FINDINGS = f"{FINDINGS} ORDER BY passport, event_dt, event_type"
