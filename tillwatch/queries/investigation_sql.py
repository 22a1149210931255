"""DuckDB reference SQL for independently validating the investigation queries."""

from tillwatch.queries.fraud_sql import LOCATED_OPERATIONS, OWNERS, REPORT, SEQUENCES
from tillwatch.queries.history_sql import BLACKLIST

BLACKLISTED_CLIENTS = f"""
WITH RECURSIVE {BLACKLIST},
holders AS (
    SELECT client_id, passport_num AS passport, count(DISTINCT card_num) AS cards
    FROM bank_clients LEFT JOIN accounts ON client = client_id LEFT JOIN cards USING (account)
    WHERE client_id IS NOT NULL GROUP BY ALL)
SELECT client_id, passport, count(listed_on) FILTER (effective_to IS NULL) > 0 AS is_blacklisted,
    count(listed_on) AS times_listed, max(received_dt) FILTER (effective_to IS NULL) AS received_dt,
    max(effective_from) FILTER (effective_to IS NULL) AS effective_from, cards
FROM holders LEFT JOIN blacklist ON passport_num = replace(passport, ' ', '') GROUP BY ALL"""

BLACKLIST_NOTICE_GAPS = f"""
WITH RECURSIVE {BLACKLIST}, {OWNERS}
SELECT passport_num, listed_on, (listed_on - effective_from::DATE)::INT AS gap_days,
    count(trans_date) AS operations, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
FROM blacklist
LEFT JOIN (SELECT DISTINCT replace(passport, ' ', '') AS passport_num, card_num FROM owners) c
    USING (passport_num)
LEFT JOIN card_transactions t ON t.card_num = c.card_num AND oper_result = 'SUCCESS'
    AND trans_date >= effective_from AND trans_date < listed_on
WHERE effective_from < listed_on GROUP BY ALL"""

EXPIRING_DOCUMENTS = """
WITH document_cards AS (
    SELECT 'passport' AS document, client_id AS holder, passport_valid_to AS expires_on, card_num
    FROM bank_clients LEFT JOIN accounts ON client = client_id LEFT JOIN cards USING (account)
    UNION
    SELECT 'contract', account, valid_to, card_num FROM accounts LEFT JOIN cards USING (account))
SELECT document, holder, expires_on, (expires_on - DATE '2024-02-25')::INT AS days_left,
    count(DISTINCT d.card_num) AS cards, count(trans_date) AS recent_operations
FROM document_cards d LEFT JOIN card_transactions t ON t.card_num = d.card_num
    AND oper_result = 'SUCCESS' AND DATE '2024-02-25' - trans_date::DATE BETWEEN 0 AND 29
WHERE holder IS NOT NULL AND days_left BETWEEN 1 AND 30 GROUP BY ALL"""

CARD_VELOCITY = """
SELECT trans_id, trans_date, card_num, count(*) OVER past_hour AS ops_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER past_hour AS rejects_1h,
    count(*) OVER past_day AS ops_24h,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') OVER past_day, 0)::DECIMAL(28, 2)
        AS spent_24h,
    max(trans_date) OVER past AS prev_dt
FROM card_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW past_hour AS (PARTITION BY card_num ORDER BY trans_date
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    past_day AS (PARTITION BY card_num ORDER BY trans_date
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    past AS (PARTITION BY card_num ORDER BY trans_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

TURNOVER_ROLLUP = f"""
WITH {LOCATED_OPERATIONS}
SELECT (3 - bit_count(grouping(trans_day, terminal_city, terminal_type)))::INT AS depth,
    trans_day, terminal_city, terminal_type, count(*) AS operations,
    count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS turnover
FROM (SELECT *, trans_date::DATE AS trans_day FROM located WHERE trans_date IS NOT NULL)
GROUP BY ROLLUP (trans_day, terminal_city, terminal_type)"""

_FLAGGED_ROWS = f"""{SEQUENCES},
flagged AS (
    SELECT *,
        EXISTS (FROM hops h WHERE h.card_num = t.card_num AND event_dt = trans_date
                AND h.trans_id IS NOT DISTINCT FROM t.trans_id) AS is_hop,
        EXISTS (FROM guesses g WHERE g.card_num = t.card_num AND event_dt = trans_date
                AND g.trans_id IS NOT DISTINCT FROM t.trans_id) AS is_guess
    FROM card_transactions t WHERE terminal IS NOT NULL)"""

TERMINAL_HOTSPOTS = f"""
WITH {_FLAGGED_ROWS}
SELECT terminal, count(*) AS operations, count(*) FILTER (is_hop) AS city_hits,
    count(*) FILTER (is_guess) AS guessing_hits,
    count(DISTINCT card_num) FILTER (is_hop OR is_guess) AS hit_cards,
    count(*) FILTER (is_hop OR is_guess) / count(*) AS hit_rate,
    rank() OVER (ORDER BY hit_cards DESC) AS place
FROM flagged GROUP BY terminal HAVING hit_cards > 0"""

COMPROMISED_TERMINALS = f"""
WITH {SEQUENCES},
uses AS (
    SELECT terminal, card_num, trans_date,
        epoch(onset - trans_date) BETWEEN 24 * 3600 AND 168 * 3600 AS exposed
    FROM card_transactions
    LEFT JOIN (SELECT card_num, min(event_dt) AS onset FROM hops GROUP BY ALL) USING (card_num)
    WHERE terminal IS NOT NULL AND card_num IS NOT NULL AND trans_date IS NOT NULL)
SELECT terminal, count(DISTINCT card_num) AS visitors,
    count(DISTINCT card_num) FILTER (exposed) AS exposed_victims,
    exposed_victims / visitors AS victim_share,
    min(trans_date) FILTER (exposed) AS first_visit, max(trans_date) FILTER (exposed) AS last_visit
FROM uses GROUP BY terminal HAVING exposed_victims >= 2"""

FRAUD_SUMMARY = f"""
WITH {REPORT}
SELECT ['day_type', 'day', 'type', 'total'][grouping(report_period, event_type) + 1] AS grain,
    report_period, event_type, count(*) AS findings,
    count(DISTINCT nullif(replace(passport, ' ', ''), '')) AS passports,
    min(event_dt) AS first_event, max(event_dt) AS last_event
FROM findings GROUP BY CUBE (report_period, event_type)"""

REPEAT_OFFENDERS = f"""
WITH {REPORT},
named AS (
    SELECT replace(passport, ' ', '') AS passport_num, * FROM findings WHERE passport_num <> ''),
streaks AS (
    SELECT passport_num, count(DISTINCT report_period) AS days
    FROM (SELECT *, report_period
              - (dense_rank() OVER (PARTITION BY passport_num ORDER BY report_period))::INT
              AS anchor
          FROM named)
    GROUP BY passport_num, anchor),
offenders AS (
    SELECT passport_num, count(DISTINCT event_type)::INT AS event_types,
        count(DISTINCT report_period)::INT AS active_days, count(*) AS findings,
        (SELECT max(days) FROM streaks s WHERE s.passport_num = n.passport_num)::INT
            AS longest_streak,
        max(event_dt) AS last_event
    FROM named n GROUP BY passport_num)
SELECT
    (row_number() OVER (ORDER BY event_types DESC, active_days DESC, findings DESC, passport_num))
    ::INT AS place, *
FROM offenders QUALIFY place <= 100"""

RULE_PRECISION = f"""
WITH {REPORT},
flags AS (SELECT DISTINCT 'fraud_' || rule_name AS rule_name, trans_id FROM hits),
overlap AS (SELECT trans_id, count(*) AS rules FROM flags GROUP BY ALL)
SELECT rule_name, count(trans_id) AS flagged, count(is_fraud) AS reviewed,
    count(*) FILTER (is_fraud) AS confirmed, count(*) FILTER (rules = 1) AS only_this_rule,
    confirmed / nullif(reviewed, 0) AS precision_share,
    confirmed / nullif((SELECT count(*) FROM fraud_labels WHERE is_fraud), 0) AS recall_share
FROM (SELECT unnest(['fraud_expired_passport', 'fraud_blacklisted_passport',
                     'fraud_invalid_contract', 'fraud_different_cities',
                     'fraud_amount_guessing', 'any']) AS rule_name)
LEFT JOIN (FROM flags UNION SELECT 'any', trans_id FROM flags) USING (rule_name)
LEFT JOIN overlap USING (trans_id) LEFT JOIN fraud_labels USING (trans_id)
GROUP BY rule_name"""

_CLIENT_VALUES = """
client_values AS (
    SELECT client_id, 1 AS kind, replace(passport_num, ' ', '') AS value FROM bank_clients
    UNION SELECT client_id, 2, regexp_replace(phone, '[^0-9]', '', 'g') FROM bank_clients
    UNION SELECT client_id, 3, account FROM bank_clients JOIN accounts ON client = client_id),
client_links AS (
    SELECT a.client_id AS here, b.client_id AS there, kind
    FROM client_values a JOIN client_values b USING (kind, value)
    WHERE value <> '' AND a.client_id <> b.client_id)"""

CLIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {_CLIENT_VALUES},
reach(client_id, member) AS (
    SELECT client_id, client_id FROM bank_clients WHERE client_id IS NOT NULL
    UNION SELECT client_id, there FROM reach JOIN client_links ON here = member AND kind < 3)
SELECT client_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {BLACKLIST}, {_CLIENT_VALUES},
reached(client_id, hops, nearest_source) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id FROM bank_clients c
    JOIN blacklist b ON b.passport_num = replace(c.passport_num, ' ', '')
    WHERE effective_to IS NULL AND client_id IS NOT NULL
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_source)
    FROM reached JOIN client_links ON here = client_id
    WHERE there NOT IN (SELECT client_id FROM recurring.reached) GROUP BY there)
FROM reached"""

GUESSING_RINGS = f"""
WITH RECURSIVE {_FLAGGED_ROWS},
ring_links AS (SELECT DISTINCT card_num, terminal FROM flagged WHERE is_guess),
reach(card_num, member) AS (
    SELECT card_num, card_num FROM ring_links
    UNION
    SELECT r.card_num, b.card_num
    FROM reach r JOIN ring_links a ON a.card_num = member JOIN ring_links b USING (terminal))
SELECT ring_id, count(DISTINCT card_num) AS cards, count(DISTINCT terminal) AS terminals,
    count(DISTINCT (card_num, terminal)) AS links, min(trans_date) AS first_event,
    max(trans_date) AS last_event
FROM flagged JOIN (SELECT card_num, min(member) AS ring_id FROM reach GROUP BY ALL) USING (card_num)
WHERE is_guess GROUP BY ALL"""

CARD_RISK_SCORES = f"""
WITH RECURSIVE {SEQUENCES},
pairs AS (
    SELECT ['card', card_num] AS here, ['terminal', terminal] AS there, count(*) AS weight
    FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL GROUP BY ALL),
arcs AS (
    SELECT here, there, weight / sum(weight) OVER (PARTITION BY here) AS share
    FROM (FROM pairs UNION ALL SELECT there, here, weight FROM pairs)),
sources AS (SELECT here AS node FROM pairs INTERSECT SELECT ['card', card_num] FROM guesses),
bases AS (
    SELECT DISTINCT here AS node,
        if(here IN (FROM sources), 1 / (SELECT count(*) FROM sources), 0)::DOUBLE AS base
    FROM arcs),
scores(step, node, score) AS (
    SELECT 0, node, base FROM bases
    UNION ALL
    SELECT step + 1, there, 0.15 * base + 0.85 * sum(score * share)
    FROM scores s JOIN arcs ON here = s.node JOIN bases b ON b.node = there
    WHERE step < 10 GROUP BY step, there, base)
SELECT node[1] AS node_type, node[2] AS node_id, score FROM scores WHERE step = 10"""
