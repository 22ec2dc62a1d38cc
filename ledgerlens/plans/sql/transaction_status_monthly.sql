WITH chosen AS (
    SELECT DISTINCT ON (transaction_pk) transaction_pk, transaction_date, status, transaction_amount
    FROM stage_tx_arrival
    ORDER BY transaction_pk, landed_at NULLS LAST, source_file NULLS FIRST, status NULLS LAST, transaction_amount NULLS FIRST
), grouped AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start,
           CASE WHEN trim(coalesce(status, ''), ' ') = '' THEN 'UNKNOWN' ELSE upper(trim(status, ' ')) END AS status_group,
           transaction_amount
    FROM chosen
), counted AS (
    SELECT month_start, status_group, count(*) AS txn_count,
           CAST(sum(CAST(transaction_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
    FROM grouped GROUP BY month_start, status_group
)
SELECT *, txn_count / sum(txn_count) OVER (PARTITION BY month_start) AS share_of_month FROM counted
