SELECT coalesce(a.day_of_week, b.day_of_week) AS day_of_week,
    coalesce(a.is_weekend, b.is_weekend) AS is_weekend,
    coalesce(a.n, 0) AS txn_count, coalesce(b.n, 0) AS interaction_count
FROM (SELECT d.day_of_week, d.is_weekend, count(*) AS n FROM fact_transactions t
      JOIN dim_date d ON d.date_pk = t.transaction_date_pk GROUP BY ALL) a
FULL OUTER JOIN (SELECT d.day_of_week, d.is_weekend, count(*) AS n FROM fact_interactions f
      JOIN dim_date d ON d.date_pk = f.interaction_date_pk GROUP BY ALL) b
  ON a.day_of_week = b.day_of_week
