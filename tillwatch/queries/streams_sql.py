"""DuckDB reference queries for independently validating the streaming jobs' final output."""

from tillwatch.queries.fraud_sql import COMPLETE_DAYS, CROSS_DAY_SEQUENCES, REPORT

COMPLETE_DAY_FINDINGS = f"""
WITH {REPORT}, {COMPLETE_DAYS} FROM findings WHERE report_period IN (FROM complete_days)"""

DOCUMENT_ALERTS = f"""
WITH {REPORT}
SELECT DISTINCT rule_name, trans_id, event_dt, card_num, passport FROM hits
WHERE rule_name IN ('expired_passport', 'blacklisted_passport', 'invalid_contract')"""

CITY_ALERTS = f"""
WITH {CROSS_DAY_SEQUENCES}
SELECT DISTINCT card_num, trans_id, event_dt, city, prev_city, prev_dt FROM hops"""

GUESSING_ALERTS = f"""
WITH {CROSS_DAY_SEQUENCES}
SELECT card_num, trans_id, event_dt, amt, first_dt, first_amt FROM guesses"""

UNIQUE_FACTS = """
SELECT * EXCLUDE (load_id), min(load_id) AS first_load_id FROM card_transactions GROUP BY ALL"""

REJECT_SPIKES = """
SELECT terminal, window_start, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(28, 2) AS rejected_amt
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10]))
          AS window_start
      FROM card_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY ALL HAVING rejects >= 5 AND 2 * rejects >= operations"""
