"""DuckDB reference queries that independently verify how staged rows are cleaned and appended."""

TYPED_ROWS = r"""
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_date,
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND transaction_date NOT LIKE '0000%'
             THEN try_cast(transaction_date AS TIMESTAMP) END AS trans_date,
        CASE WHEN regexp_full_match(amount, ' *[+-]?\d+([.,]\d+)? *')
             THEN try_cast(replace(amount, ',', '.') AS DECIMAL(18, 2)) END AS amt
    FROM staged_transactions)"""

CLEAN_TRANSACTIONS = f"""
WITH {TYPED_ROWS}
SELECT row_id, transaction_id AS trans_id, trans_date, card_num, oper_type, amt, oper_result,
    terminal,
    CASE WHEN trans_date IS NULL THEN 'bad_date' WHEN amt IS NULL THEN 'bad_amount' ELSE 'ok' END
        AS status
FROM typed"""

FACTS_AFTER_APPEND = f"""
WITH {TYPED_ROWS},
facts AS (
    SELECT trans_date, amt, false AS is_new FROM card_transactions
    UNION ALL
    SELECT trans_date, amt, true FROM typed t
    WHERE trans_date IS NOT NULL AND NOT EXISTS (
        FROM load_registry r
        WHERE category_type = 'transactions' AND r.branch = t.branch
            AND file_create_dt = file_date))
SELECT trans_date::DATE AS trans_day, count(*) FILTER (NOT is_new) AS stored_rows,
    count(*) FILTER (is_new) AS appended_rows, sum(amt)::DECIMAL(28, 2) AS total_amt
FROM facts GROUP BY ALL"""
