"""DuckDB reference SQL for independently validating the fraud rules and report."""

from tillwatch.queries.dimensions_sql import MASTER_VERSIONS
from tillwatch.queries.history_sql import BLACKLIST, DAILY_TERMINALS

OWNERS = """
owners AS (
    SELECT DISTINCT card_num, account, valid_to, client_id, passport_num AS passport,
        concat(last_name, ' ', first_name, ' ', patronymic) AS fio, phone, passport_valid_to
    FROM cards JOIN accounts USING (account) JOIN bank_clients ON client = client_id)"""

LOCATED_OPERATIONS = f"""{DAILY_TERMINALS},
days_in_force AS (
    SELECT trans_day, max(file_date) AS file_date
    FROM (SELECT DISTINCT trans_date::DATE AS trans_day FROM card_transactions)
    JOIN snapshot_days ON file_date <= trans_day GROUP BY ALL),
located AS (
    SELECT o.*, t.terminal_id, t.terminal_type, t.terminal_city
    FROM card_transactions o LEFT JOIN days_in_force d ON d.trans_day = o.trans_date::DATE
    LEFT JOIN daily_terminals t ON t.file_date = d.file_date AND t.terminal_id = o.terminal)"""

COMPLETE_DAYS = """
complete_days AS (
    SELECT file_create_dt FROM load_registry
    WHERE category_type IN ('transactions', 'terminals', 'passport_blacklist')
    GROUP BY ALL HAVING count(DISTINCT category_type) = 3)"""

CARD_DAY_PARTITION = "card_num, trans_date::DATE"
_HIT_COLUMNS = "trans_id, event_dt, card_num, passport, fio, phone"


def build_sequence_ctes(
    partition_by: str = CARD_DAY_PARTITION, source_table: str = "located"
) -> str:
    """Build the ``visits``, ``hops``, ``attempts`` and ``guesses`` CTEs."""
    return f"""
visits AS (
    SELECT trans_id, trans_date AS event_dt, card_num, terminal_city AS city,
        lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_dt
    FROM {source_table} WHERE card_num IS NOT NULL AND terminal_id IS NOT NULL
    WINDOW w AS (PARTITION BY {partition_by} ORDER BY trans_date, trans_id, terminal_city)),
hops AS (FROM visits WHERE city <> prev_city AND event_dt <= prev_dt + INTERVAL 1 HOUR),
attempts AS MATERIALIZED (
    SELECT trans_id, trans_date AS event_dt, card_num, oper_result, amt, row_number() OVER w AS n,
        lag(oper_result) OVER w AS prev_result, lag(amt) OVER w AS prev_amt,
        lag(trans_date) OVER w AS prev_dt, lag(oper_result, 2) OVER w AS first_result,
        lag(amt, 2) OVER w AS first_amt, lag(trans_date, 2) OVER w AS first_dt
    FROM {source_table}
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND oper_result IN ('SUCCESS', 'REJECT')
    WINDOW w AS (PARTITION BY {partition_by} ORDER BY trans_date, trans_id, oper_result, amt)),
guesses AS (
    SELECT trans_id, event_dt, card_num, amt, first_dt, first_amt FROM attempts
    WHERE oper_result = 'SUCCESS' AND prev_result = 'REJECT' AND first_result = 'REJECT'
        AND first_amt > prev_amt AND prev_amt > amt
        AND event_dt <= first_dt + INTERVAL 20 MINUTE)"""


SEQUENCES = f"{LOCATED_OPERATIONS}, {build_sequence_ctes()}"
CROSS_DAY_SEQUENCES = f"{LOCATED_OPERATIONS}, {build_sequence_ctes('card_num')}"


def build_report_ctes(source_table: str) -> str:
    """Build one CTE per fraud rule, plus the combined ``hits`` and deduplicated ``findings``."""
    return f"""{build_sequence_ctes(CARD_DAY_PARTITION, source_table)},
successes AS (
    SELECT trans_id, trans_date AS event_dt, owners.* FROM {source_table} JOIN owners USING (card_num)
    WHERE oper_result = 'SUCCESS'),
expired_passport AS (
    SELECT DISTINCT {_HIT_COLUMNS}, passport_valid_to, event_dt::DATE = passport_valid_to AS on_expiry_day
    FROM successes WHERE event_dt > passport_valid_to::TIMESTAMP),
invalid_contract AS (
    SELECT DISTINCT {_HIT_COLUMNS}, account, valid_to, event_dt::DATE = valid_to AS on_expiry_day
    FROM successes WHERE event_dt > valid_to::TIMESTAMP),
blacklisted_passport AS (
    SELECT DISTINCT {_HIT_COLUMNS}, received_dt
    FROM successes JOIN blacklist ON replace(passport, ' ', '') = passport_num
    WHERE effective_from <= event_dt AND coalesce(effective_to > event_dt, true)
        AND strftime(received_dt, '%Y-%m') = strftime(event_dt, '%Y-%m')),
different_cities AS (
    SELECT DISTINCT {_HIT_COLUMNS}, city, prev_city, prev_dt FROM hops JOIN owners USING (card_num)),
amount_guessing AS (
    SELECT DISTINCT {_HIT_COLUMNS}, amt, first_dt, first_amt FROM guesses JOIN owners USING (card_num)),
hits AS (
    SELECT 'expired_passport' AS rule_name, {_HIT_COLUMNS} FROM expired_passport
    UNION SELECT 'blacklisted_passport', {_HIT_COLUMNS} FROM blacklisted_passport
    UNION SELECT 'invalid_contract', {_HIT_COLUMNS} FROM invalid_contract
    UNION SELECT 'different_cities', {_HIT_COLUMNS} FROM different_cities
    UNION SELECT 'amount_guessing', {_HIT_COLUMNS} FROM amount_guessing),
labelled_hits AS (
    SELECT event_dt, passport, fio, phone,
        CASE rule_name WHEN 'invalid_contract' THEN 'Недействующий договор'
            WHEN 'different_cities' THEN 'Операции в разных городах'
            WHEN 'amount_guessing' THEN 'Подбор суммы'
            ELSE 'Просроченный/заблокированный паспорт' END AS event_type
    FROM hits),
findings AS (
    SELECT *, DATE '2024-03-06' AS report_dt, event_dt::DATE AS report_period FROM labelled_hits
    QUALIFY row_number() OVER (PARTITION BY passport, event_dt, event_type ORDER BY fio, phone) = 1
)"""


LOOKUPS = f"RECURSIVE {BLACKLIST}, {OWNERS}, {LOCATED_OPERATIONS}"
REPORT = f"{LOOKUPS}, {build_report_ctes('located')}"

EXPIRED_PASSPORT = f"WITH {REPORT} FROM expired_passport"
BLACKLISTED_PASSPORT = f"WITH {REPORT} FROM blacklisted_passport"
INVALID_CONTRACT = f"WITH {REPORT} FROM invalid_contract"
DIFFERENT_CITIES = f"WITH {REPORT} FROM different_cities"
AMOUNT_GUESSING = f"WITH {REPORT} FROM amount_guessing"

FRAUD_REPORT = f"""
WITH {REPORT}
SELECT sha256(to_json([passport, event_dt::VARCHAR, event_type])::VARCHAR) AS id, * FROM findings"""

PENDING_FINDINGS = f"""
WITH {REPORT}, {COMPLETE_DAYS}
FROM findings
WHERE report_period IN (FROM complete_days EXCEPT SELECT report_period FROM report_runs)"""

BACKFILLED_FINDINGS = f"""
WITH {LOOKUPS},
cutoffs AS (SELECT report_period, max(process_dt) AS cutoff FROM report_runs GROUP BY ALL),
marked AS (
    SELECT located.*, coalesce(process_dt > cutoff, false) AS is_late
    FROM located LEFT JOIN load_registry USING (load_id)
    LEFT JOIN cutoffs ON report_period = trans_date::DATE),
timely AS (FROM marked WHERE NOT is_late),
both_reports AS (
    (WITH {build_report_ctes("timely")} SELECT *, 0 AS is_new FROM findings)
    UNION ALL
    (WITH {build_report_ctes("marked")} SELECT *, 1 AS is_new FROM findings))
SELECT event_dt, passport, fio, phone, event_type, report_period,
    CASE WHEN count(*) OVER w = 2 THEN 'kept' WHEN is_new = 1 THEN 'added' ELSE 'withdrawn' END
        AS status
FROM both_reports WHERE report_period IN (SELECT trans_date::DATE FROM marked WHERE is_late)
WINDOW w AS (PARTITION BY passport, event_dt, event_type)
QUALIFY is_new = max(is_new) OVER w"""

ACROSS_MIDNIGHT = f"""
WITH {CROSS_DAY_SEQUENCES}, {OWNERS}
SELECT DISTINCT rule_name, {_HIT_COLUMNS}, first_dt
FROM (SELECT 'different_cities' AS rule_name, trans_id, event_dt, card_num, prev_dt AS first_dt
      FROM hops
      UNION ALL SELECT 'amount_guessing', trans_id, event_dt, card_num, first_dt FROM guesses)
JOIN owners USING (card_num) WHERE first_dt::DATE < event_dt::DATE"""

CITIES_BY_CLIENT = f"""
WITH {LOCATED_OPERATIONS}, {OWNERS},
client_visits AS (
    SELECT DISTINCT client_id, trans_id, trans_date AS event_dt, card_num, terminal_city AS city
    FROM located JOIN owners USING (card_num) WHERE terminal_city IS NOT NULL)
SELECT a.*, count(DISTINCT b.city)::INT AS other_cities, max(b.event_dt) AS last_other_dt
FROM client_visits a JOIN client_visits b ON a.client_id = b.client_id AND a.city <> b.city
    AND b.event_dt BETWEEN a.event_dt - INTERVAL 1 HOUR AND a.event_dt
GROUP BY ALL"""

# Recurse backward from each successful transaction while the preceding attempt is a rejection
# with a larger amount.
_CHAINS = f"""RECURSIVE {SEQUENCES},
chains AS (
    SELECT trans_id, event_dt, card_num, amt, n, 0 AS rejects, event_dt AS first_dt,
        amt AS first_amt
    FROM attempts WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT c.trans_id, c.event_dt, c.card_num, c.amt, c.n, c.rejects + 1, a.event_dt, a.amt
    FROM chains c JOIN attempts a ON a.card_num = c.card_num AND a.n = c.n - c.rejects - 1
        AND a.event_dt::DATE = c.event_dt::DATE
    WHERE a.oper_result = 'REJECT' AND a.amt > c.first_amt)"""

GUESSING_CHAINS = f"""
WITH {_CHAINS}
SELECT * EXCLUDE (n) FROM chains WHERE rejects >= 3 AND event_dt <= first_dt + INTERVAL 20 MINUTE
QUALIFY rejects = max(rejects) OVER (PARTITION BY card_num, event_dt, n)"""

THRESHOLD_SWEEP = f"""
WITH {_CHAINS},
grid AS (
    SELECT 'different_cities' AS rule_name, unnest([15, 30, 60, 120, 240]) AS limit_minutes,
        0 AS min_rejects
    UNION ALL
    SELECT 'amount_guessing', unnest([5, 10, 20, 30, 60]), range::INT FROM range(1, 5)),
patterns AS (
    SELECT card_num, 0 AS rejects, epoch(event_dt - prev_dt) AS span FROM visits
    WHERE city <> prev_city
    UNION ALL SELECT card_num, rejects, epoch(event_dt - first_dt) FROM chains WHERE rejects > 0)
SELECT grid.*, count(card_num) AS operations, count(DISTINCT card_num) AS cards
FROM grid LEFT JOIN patterns ON rejects = min_rejects AND span <= 60 * limit_minutes GROUP BY ALL"""

CONTRACT_AS_OF = f"""
WITH {MASTER_VERSIONS}
SELECT DISTINCT trans_id, trans_date AS event_dt, card_num, c.account, a.client AS client_id,
    a.valid_to
FROM card_transactions
JOIN versions c ON c.entity = 'card' AND c.entity_key = card_num
JOIN versions a ON a.entity = 'account' AND a.entity_key = c.account
WHERE oper_result = 'SUCCESS' AND NOT c.deleted_flg AND NOT a.deleted_flg
    AND trans_date >= greatest(c.effective_from, a.effective_from)
    AND trans_date < least(c.effective_to, a.effective_to, TIMESTAMP 'infinity')
    AND trans_date > a.valid_to::TIMESTAMP"""

FINDING_EVIDENCE = f"""
WITH {REPORT},
periods AS (
    SELECT passport, event_dt, 'Просроченный/заблокированный паспорт' AS event_type, card_num,
        event_dt AS first_dt
    FROM hits WHERE rule_name LIKE '%passport'
    UNION SELECT passport, event_dt, 'Недействующий договор', card_num, event_dt
    FROM invalid_contract
    UNION SELECT passport, event_dt, 'Операции в разных городах', card_num, prev_dt
    FROM different_cities
    UNION SELECT passport, event_dt, 'Подбор суммы', card_num, first_dt FROM amount_guessing),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM card_transactions),
traced AS (
    SELECT DISTINCT passport, event_dt, event_type, n FROM periods JOIN numbered USING (card_num)
    WHERE trans_date BETWEEN first_dt AND event_dt)
SELECT passport, event_dt, event_type, trans_id, trans_date, card_num, amt, oper_result, terminal,
    load_id, branch, file_name
FROM traced JOIN numbered USING (n) LEFT JOIN load_registry USING (load_id)"""
