"""DuckDB SQL versions of the dimension queries, used as an independent cross-check."""

from tillwatch.queries.history_sql import BLACKLIST

_ATTRIBUTES = """account, valid_to, client, last_name, first_name, patronymic, date_of_birth,
    passport_num, passport_valid_to, phone"""

MASTER_VERSIONS = f"""
stored AS (
    SELECT 'card' AS entity, card_num AS entity_key, * EXCLUDE (card_num) FROM cards
    UNION ALL BY NAME
    SELECT 'account' AS entity, account AS entity_key, * EXCLUDE (account) FROM accounts
    UNION ALL BY NAME
    SELECT 'client' AS entity, client_id AS entity_key, * EXCLUDE (client_id) FROM bank_clients),
counted_changes AS (
    FROM master_changes WHERE changed_at > TIMESTAMP '1900-01-01'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY entity, entity_key, changed_at)),
master_events AS (
    (SELECT *, TIMESTAMP '1900-01-01' AS changed_at, false AS is_deleted FROM stored
     QUALIFY row_number() OVER (PARTITION BY entity, entity_key ORDER BY {_ATTRIBUTES}) = 1)
    UNION ALL BY NAME
    SELECT entity, entity_key, changed_at, is_deleted, account
    FROM counted_changes WHERE entity = 'card'
    UNION ALL BY NAME
    SELECT entity, entity_key, changed_at, is_deleted, valid_to, client
    FROM counted_changes WHERE entity = 'account'
    UNION ALL BY NAME
    SELECT * EXCLUDE (account, valid_to, client) FROM counted_changes WHERE entity = 'client'),
compared AS (
    SELECT entity, entity_key, changed_at, is_deleted, struct_pack({_ATTRIBUTES}) AS now,
        lag(now) OVER w AS was, lag(NOT is_deleted, 1, false) OVER w AS was_live
    FROM master_events WHERE entity_key IS NOT NULL
    WINDOW w AS (PARTITION BY entity, entity_key ORDER BY changed_at)),
versions AS (
    SELECT entity, entity_key, unnest(if(is_deleted, was, now)), changed_at AS effective_from,
        lead(changed_at) OVER (PARTITION BY entity, entity_key ORDER BY changed_at) AS effective_to,
        is_deleted AS deleted_flg, was_live
    FROM compared WHERE if(is_deleted, was_live, NOT was_live OR was IS DISTINCT FROM now))"""

DIMENSION_HISTORY = f"WITH {MASTER_VERSIONS} SELECT * EXCLUDE (was_live) FROM versions"

CURRENT_DIMENSIONS = f"""
WITH {MASTER_VERSIONS},
copied AS (
    SELECT entity, entity_key, min(create_dt) AS created, max(update_dt) AS updated
    FROM stored GROUP BY ALL),
births AS (
    SELECT entity, entity_key, max(effective_from) AS born FROM versions WHERE NOT was_live
    GROUP BY ALL)
SELECT entity, entity_key, {_ATTRIBUTES},
    if(born = TIMESTAMP '1900-01-01', created, born::DATE) AS create_dt,
    if(effective_from = TIMESTAMP '1900-01-01', updated, effective_from::DATE) AS update_dt
FROM versions JOIN births USING (entity, entity_key) LEFT JOIN copied USING (entity, entity_key)
WHERE effective_to IS NULL AND NOT deleted_flg"""

CARD_OWNER_TIMELINE = f"""
WITH {MASTER_VERSIONS},
held AS (
    SELECT c.entity_key AS card_num, a.client AS client_id,
        greatest(c.effective_from, a.effective_from) AS since,
        least(c.effective_to, a.effective_to, TIMESTAMP 'infinity') AS until
    FROM versions c JOIN versions a ON a.entity_key = c.account
    WHERE c.entity = 'card' AND a.entity = 'account' AND NOT c.deleted_flg AND NOT a.deleted_flg
        AND a.client IS NOT NULL AND since < until),
marked AS (
    SELECT *, since IS DISTINCT FROM
        lag(until) OVER (PARTITION BY card_num, client_id ORDER BY since) AS starts
    FROM held),
periods AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY card_num, client_id ORDER BY since) AS period
    FROM marked)
SELECT card_num, client_id, min(since) AS held_from,
    nullif(max(until), TIMESTAMP 'infinity') AS held_to
FROM periods GROUP BY card_num, client_id, period"""

CARD_BLOCK_PERIODS = f"""
WITH RECURSIVE {BLACKLIST}, {MASTER_VERSIONS},
live AS MATERIALIZED (FROM versions WHERE NOT deleted_flg),
contracts AS (
    SELECT c.entity_key AS card_num, a.valid_to, a.client,
        greatest(c.effective_from, a.effective_from) AS since,
        least(c.effective_to, a.effective_to, TIMESTAMP 'infinity') AS until
    FROM live c JOIN live a ON a.entity_key = c.account
    WHERE c.entity = 'card' AND a.entity = 'account'),
holders AS (
    SELECT card_num, k.passport_valid_to, replace(k.passport_num, ' ', '') AS passport_num,
        greatest(since, k.effective_from) AS since, least(until, k.effective_to) AS until
    FROM contracts c JOIN live k ON k.entity_key = c.client AND k.entity = 'client'),
causes(card_num, reason, since, until) AS (
    SELECT card_num, 'contract', greatest(since, valid_to::TIMESTAMP), until
    FROM contracts WHERE valid_to IS NOT NULL
    UNION
    SELECT card_num, 'expired_passport', greatest(since, passport_valid_to::TIMESTAMP), until
    FROM holders WHERE passport_valid_to IS NOT NULL
    UNION
    SELECT card_num, 'blacklist', greatest(since, effective_from), least(until, effective_to)
    FROM holders JOIN blacklist USING (passport_num)),
begun AS MATERIALIZED (
    FROM causes WHERE since < until AND since <= TIMESTAMP '2024-02-26 07:00:00'),
openings AS (
    SELECT DISTINCT card_num, since AS blocked_from FROM begun b
    WHERE NOT EXISTS (
        FROM begun e WHERE e.card_num = b.card_num AND e.since < b.since AND e.until >= b.since))
SELECT b.card_num, blocked_from,
    if(max(until) <= TIMESTAMP '2024-02-26 07:00:00', max(until), NULL) AS blocked_to,
    list_sort(list(DISTINCT reason)) AS reasons
FROM begun b ASOF JOIN openings o ON b.card_num = o.card_num AND since >= blocked_from
GROUP BY ALL"""

DIMENSION_PROFILE = """
WITH source_rows AS (
    SELECT 'cards' AS table_name, card_num AS key, 'accounts' AS parent_table, account AS parent,
        greatest(length(card_num), length(account), 0) <= 128 AS loaded FROM cards
    UNION ALL
    SELECT 'accounts', account, 'bank_clients', client,
        greatest(length(account), length(client), 0) <= 128 FROM accounts
    UNION ALL
    SELECT 'bank_clients', client_id, NULL, NULL,
        greatest(length(client_id), length(last_name), length(first_name), length(patronymic),
            length(passport_num), length(phone), 0) <= 128 FROM bank_clients),
loaded_keys AS (SELECT table_name, key, count(*) AS n FROM source_rows WHERE loaded GROUP BY ALL)
SELECT t.table_name, count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (NOT loaded) AS rejected_rows,
    count(*) FILTER (loaded AND r.key IS NULL) AS null_keys, count(DISTINCT k.key) AS distinct_keys,
    count(DISTINCT k.key) FILTER (k.n > 1) AS repeated_keys,
    count(parent_table) FILTER (loaded AND p.key IS NULL) AS orphan_rows
FROM (VALUES ('cards'), ('accounts'), ('bank_clients')) t(table_name)
LEFT JOIN source_rows r ON r.table_name = t.table_name
LEFT JOIN loaded_keys k ON k.table_name = r.table_name AND k.key = r.key
LEFT JOIN loaded_keys p ON p.table_name = r.parent_table AND p.key = r.parent
GROUP BY ALL"""
