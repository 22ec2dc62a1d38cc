WITH runs AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS ord
    FROM (SELECT DISTINCT extract_date FROM customer_feed)
), seen AS (
    SELECT DISTINCT c.customer_id, r.ord, r.extract_date FROM customer_feed c JOIN runs r USING (extract_date)
), seq AS (
    SELECT *, lag(ord) OVER (PARTITION BY customer_id ORDER BY ord) AS prev,
        min(extract_date) OVER (PARTITION BY customer_id) AS first_seen
    FROM seen
)
SELECT s.customer_id, s.first_seen, g.extract_date AS gap_from, s.extract_date AS returned_on
FROM seq s JOIN runs g ON g.ord = s.prev + 1
WHERE s.ord - s.prev > 1
