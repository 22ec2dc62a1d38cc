-- The model relations written in DuckDB SQL over the four raw feed tables.
-- Each reference query appends one SELECT to this list of common table
-- expressions; it restates what the Spark jobs compute so the two can be
-- compared row for row.
WITH
stage_customer AS (
    SELECT
        customer_id,
        trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name,
        lower(trim(email, ' ')) AS email,
        regexp_replace(nullif(regexp_replace(mobile, '[^0-9+]', '', 'g'), ''), '^\+?63', '0') AS mobile,
        lower(trim(gender, ' ')) AS gender,
        CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d') AS DATE) END AS date_of_birth,
        CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(trim(signup_date, ' '), '%Y-%m-%d') AS DATE) END AS signup_date,
        extract_date
    FROM customer_feed
),
stage_crm_interactions AS (
    SELECT
        md5(coalesce(CAST(interaction_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
            CAST(row_number() OVER (
                PARTITION BY interaction_id
                ORDER BY interaction_date ASC NULLS FIRST, customer_id ASC NULLS FIRST,
                         upper(trim(interaction_type, ' ')) ASC NULLS FIRST,
                         lower(interaction_type) ASC NULLS FIRST) AS VARCHAR)) AS interaction_pk,
        interaction_id,
        customer_id,
        lower(interaction_type) AS interaction_type,
        interaction_date
    FROM crm_interaction_feed
),
stage_product_enrollments AS (
    SELECT
        md5(coalesce(CAST(product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(product_type, '_dbt_utils_surrogate_key_null_')) AS enrollment_pk,
        product_id,
        customer_id,
        trim(product_type, ' ') AS product_type,
        enrollment_date,
        "limit" AS credit_limit,
        extract_date
    FROM product_enrollment_feed
),
stage_tx_arrival AS (
    SELECT
        md5(coalesce(CAST(transaction_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(strftime(transaction_date, '%Y%m%d%H%M%S'), '_dbt_utils_surrogate_key_null_')) AS transaction_pk,
        transaction_id,
        customer_id,
        product_id,
        transaction_amount,
        closing_balance,
        transaction_date AS transaction_ts,
        CAST(transaction_date AS DATE) AS transaction_date,
        strftime(transaction_date, '%H:%M:%S') AS transaction_time,
        status,
        source_file,
        landed_at
    FROM transaction_history_feed
),
stage_transaction_history AS (
    SELECT * EXCLUDE (source_file, landed_at) FROM stage_tx_arrival
),
distinct_transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_pk
            ORDER BY landed_at, source_file, transaction_id NULLS LAST, customer_id NULLS LAST,
                     product_id NULLS LAST, transaction_amount NULLS LAST, closing_balance NULLS LAST,
                     transaction_ts NULLS LAST, status NULLS LAST) AS rn
        FROM stage_tx_arrival
    ) WHERE rn = 1
),
dim_date AS (
    SELECT
        CAST(d AS DATE) AS date,
        CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_pk,
        CAST(year(d) AS INTEGER) AS year,
        CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month,
        CAST(day(d) AS INTEGER) AS day,
        CAST(weekofyear(d) AS INTEGER) AS week_of_year,
        CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
        dayofweek(d) IN (0, 6) AS is_weekend,
        CAST(last_day(d) AS DATE) AS month_end_date,
        CAST(date_trunc('month', d) AS DATE) AS month_start_date
    FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2099-12-31', INTERVAL 1 DAY) AS t(d)
),
dim_time AS (
    SELECT
        md5(CAST(s AS VARCHAR)) AS time_pk,
        CAST(s AS INTEGER) AS second_of_day,
        CAST(s // 3600 AS BIGINT) AS hour,
        CAST((s % 3600) // 60 AS BIGINT) AS minute,
        CAST(s % 60 AS INTEGER) AS second,
        lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0')
            || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS time_label
    FROM range(0, 86400) AS t(s)
),
fact_transactions AS (
    -- Keys follow from the value itself; dates outside the calendar have none.
    SELECT transaction_pk,
        CASE WHEN transaction_date >= DATE '2010-01-01' AND transaction_date < DATE '2099-12-31'
             THEN CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT) END AS transaction_date_pk,
        md5(CAST(epoch(date_trunc('second', transaction_ts))::BIGINT
                 - epoch(date_trunc('day', transaction_ts))::BIGINT AS VARCHAR)) AS transaction_time_pk,
        transaction_id, customer_id, product_id, transaction_amount, closing_balance,
        date_trunc('second', transaction_ts) AS transaction_ts
    FROM distinct_transactions
),
fact_interactions AS (
    SELECT
        s.interaction_pk,
        s.interaction_id,
        d.date_pk AS interaction_date_pk,
        s.customer_id,
        di.interaction_type,
        CAST(1 AS INTEGER) AS interaction_count
    FROM stage_crm_interactions s
    LEFT JOIN dim_date d ON d.date = s.interaction_date
    LEFT JOIN (SELECT interaction_pk, interaction_type FROM stage_crm_interactions
               WHERE trim(interaction_type, ' ') <> '') di ON di.interaction_pk = s.interaction_pk
),
dim_interactions AS (
    SELECT interaction_pk, interaction_id, interaction_type
    FROM stage_crm_interactions
    WHERE trim(interaction_type, ' ') <> ''
),
-- Customer history: per extract a customer with exactly one distinct staged
-- row is applied; a version starts where the row differs from the previous
-- applied row; customers never close.
cust_rows AS (
    SELECT DISTINCT customer_id, extract_date, first_name, last_name, email, mobile, gender,
           date_of_birth, signup_date
    FROM stage_customer
),
cust_clean AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id, extract_date) AS n FROM cust_rows
    ) WHERE n = 1
),
cust_marked AS (
    SELECT *,
        lag(extract_date) OVER w AS p_ext,
        lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(email) OVER w AS p3,
        lag(mobile) OVER w AS p4, lag(gender) OVER w AS p5, lag(date_of_birth) OVER w AS p6,
        lag(signup_date) OVER w AS p7
    FROM cust_clean
    WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
),
cust_starts AS (
    SELECT * FROM cust_marked
    WHERE p_ext IS NULL
       OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2 OR email IS DISTINCT FROM p3
       OR mobile IS DISTINCT FROM p4 OR gender IS DISTINCT FROM p5 OR date_of_birth IS DISTINCT FROM p6
       OR signup_date IS DISTINCT FROM p7
),
customer_history AS (
    SELECT customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date,
        CAST(extract_date AS TIMESTAMP) AS valid_from,
        CAST(lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS TIMESTAMP) AS valid_to
    FROM cust_starts
),
dim_customer AS (
    SELECT *, valid_to IS NULL AS is_current FROM customer_history
),
-- Enrollment history: as for customers, but an open enrollment missing from
-- an extract closes at that extract.  Present extracts of a key form islands
-- of consecutive extract numbers; leaving an island means an absence.
enr_runs AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS ord
    FROM (SELECT DISTINCT extract_date FROM product_enrollment_feed)
),
enr_rows AS (
    SELECT DISTINCT enrollment_pk, extract_date, product_id, customer_id, enrollment_date,
           upper(product_type) AS product_type, credit_limit
    FROM stage_product_enrollments
),
enr_present AS (
    SELECT p.enrollment_pk, p.extract_date, p.n, r.ord,
           r.ord - row_number() OVER (PARTITION BY p.enrollment_pk ORDER BY r.ord) AS island
    FROM (SELECT enrollment_pk, extract_date, count(*) AS n FROM enr_rows GROUP BY ALL) p
    JOIN enr_runs r USING (extract_date)
),
enr_islands AS (
    SELECT *, max(ord) OVER (PARTITION BY enrollment_pk, island) AS island_end FROM enr_present
),
enr_clean AS (
    SELECT r.*, p.ord, p.island, p.island_end
    FROM enr_rows r JOIN enr_islands p USING (enrollment_pk, extract_date)
    WHERE p.n = 1
),
enr_marked AS (
    SELECT *,
        lag(ord) OVER w AS p_ord, lag(island) OVER w AS p_island,
        lag(product_type) OVER w AS p_type, lag(credit_limit) OVER w AS p_limit
    FROM enr_clean
    WINDOW w AS (PARTITION BY enrollment_pk ORDER BY ord)
),
enr_starts AS (
    SELECT *, lead(ord) OVER (PARTITION BY enrollment_pk ORDER BY ord) AS next_ord
    FROM enr_marked
    WHERE p_ord IS NULL OR p_island <> island
       OR product_type IS DISTINCT FROM p_type OR credit_limit IS DISTINCT FROM p_limit
),
enr_ends AS (
    SELECT s.*,
        least(coalesce(s.next_ord, 1000000000),
              CASE WHEN s.island_end < (SELECT max(ord) FROM enr_runs) THEN s.island_end + 1
                   ELSE 1000000000 END) AS end_ord
    FROM enr_starts s
),
enrollment_history AS (
    SELECT e.enrollment_pk, e.product_id, e.customer_id, e.enrollment_date, e.product_type, e.credit_limit,
        CAST(e.extract_date AS TIMESTAMP) AS valid_from,
        CAST(r.extract_date AS TIMESTAMP) AS valid_to
    FROM enr_ends e LEFT JOIN enr_runs r ON r.ord = e.end_ord
),
dim_product AS (
    SELECT enrollment_pk, product_id, product_type, valid_from, valid_to, valid_to IS NULL AS is_current
    FROM enrollment_history
),
fact_product_enrollments AS (
    -- Every version of the product that was valid at midnight of the enrollment date.
    WITH newest AS (
        SELECT DISTINCT ON (enrollment_pk, product_id, customer_id, product_type, enrollment_date, credit_limit) *
        FROM stage_product_enrollments
        WHERE extract_date IN (SELECT max(extract_date) FROM stage_product_enrollments)
    ), dated AS (
        SELECT *, CASE WHEN enrollment_date >= DATE '2010-01-01' AND enrollment_date < DATE '2099-12-31'
                       THEN CAST(strftime(enrollment_date, '%Y%m%d') AS BIGINT) END AS date_key,
            (SELECT list(h.enrollment_pk) FROM enrollment_history h
             WHERE h.product_id = n.product_id AND h.valid_from <= n.enrollment_date
               AND coalesce(h.valid_to > n.enrollment_date, true)) AS versions
        FROM newest n
    )
    SELECT date_key AS enrollment_date_pk, unnest(coalesce(versions, [NULL])) AS product_enrollment_pk,
        product_id, customer_id, CAST(credit_limit AS DECIMAL(18, 2)) AS credit_limit
    FROM dated
),
-- Customer profile figures for the window 2024-10-03 .. 2024-12-31.
tx_window AS (
    SELECT t.customer_id, count(*) AS txn_count_90d,
        CAST(round(sum(CAST(t.transaction_amount AS DECIMAL(18, 2))), 2) AS DOUBLE) AS txn_amount_90d,
        max(d.date) AS last_transaction_date
    FROM fact_transactions t JOIN dim_date d ON d.date_pk = t.transaction_date_pk
    WHERE d.date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' AND t.transaction_amount <> 0
      AND t.customer_id IS NOT NULL
    GROUP BY t.customer_id
),
intr_window AS (
    SELECT f.customer_id, count(*) AS interactions_90d, max(d.date) AS last_interaction_date
    FROM fact_interactions f JOIN dim_date d ON d.date_pk = f.interaction_date_pk
    WHERE d.date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' AND f.customer_id IS NOT NULL
    GROUP BY f.customer_id
),
holdings AS (
    -- Current versions are counted per product id first, then weigh its enrollments.
    WITH versions AS (
        SELECT product_id, count(*) AS n, list(lower(trim(product_type, ' '))) AS types,
            count(*) FILTER (lower(trim(product_type, ' ')) = 'credit card') AS cards
        FROM dim_product WHERE is_current GROUP BY product_id
    )
    SELECT customer_id, sum(n) AS products_held_count,
        array_to_string(list_sort(list_distinct(flatten(list(types)))), ', ') AS product_types_held,
        CAST(sum(cards * coalesce(credit_limit, 0)) AS DECIMAL(28, 2)) AS total_credit_limit_current
    FROM fact_product_enrollments JOIN versions USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
lifetime AS (
    SELECT customer_id, count(*) AS txn_count,
        CAST(round(sum(CAST(transaction_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_txn_value_lifetime
    FROM fact_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
),
profiles AS (
    -- All figures stacked, one row per customer and source, then folded into one.
    WITH stacked AS (
        FROM tx_window UNION ALL BY NAME FROM intr_window UNION ALL BY NAME FROM holdings
        UNION ALL BY NAME SELECT customer_id, total_txn_value_lifetime FROM lifetime
    ), folded AS (
        SELECT customer_id, max(COLUMNS(* EXCLUDE customer_id)) FROM stacked GROUP BY customer_id
    )
    SELECT customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date,
        greatest(txn_count_90d, interactions_90d, 0) > 0 AS is_active90,
        last_transaction_date, last_interaction_date,
        CAST(ifnull(txn_count_90d, 0) AS BIGINT) AS txn_count_90d, ifnull(txn_amount_90d, 0.0) AS txn_amount_90d,
        ifnull(total_txn_value_lifetime, 0.0) AS total_txn_value_lifetime,
        CAST(ifnull(products_held_count, 0) AS BIGINT) AS products_held_count, product_types_held,
        CAST(ifnull(total_credit_limit_current, 0) AS DECIMAL(28, 2)) AS total_credit_limit_current
    FROM (FROM dim_customer WHERE is_current) LEFT JOIN folded USING (customer_id)
)
