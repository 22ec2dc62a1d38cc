WITH held AS (
    SELECT extract_date, product_id, customer_id,
        coalesce(min(nullif(lower(trim(product_type, ' ')), '')), 'unknown') AS kind,
        coalesce(max(CAST("limit" AS DECIMAL(18, 2))), 0) AS most
    FROM product_enrollment_feed GROUP BY ALL
), periods AS (
    SELECT extract_date AS ends, lag(extract_date) OVER (ORDER BY extract_date) AS starts
    FROM (SELECT DISTINCT extract_date FROM product_enrollment_feed)
), compared AS (
    SELECT ends, o.kind AS was, c.kind AS now, o.most AS opening, c.most AS closing
    FROM (SELECT * FROM periods JOIN held ON extract_date = starts) o
    FULL JOIN (SELECT * FROM periods JOIN held ON extract_date = ends WHERE starts IS NOT NULL) c
        USING (ends, product_id, customer_id)
)
SELECT ends AS extract_date, kind AS product_type,
    count(*) FILTER (side = 'o') AS opening_count,
    count(*) FILTER (side = 'c' AND was IS NULL) AS opened,
    count(*) FILTER (side = 'o' AND now IS NULL) AS closed,
    count(*) FILTER (side = 'c' AND was <> now) AS moved_in,
    count(*) FILTER (side = 'o' AND was <> now) AS moved_out,
    count(*) FILTER (side = 'c') AS closing_count,
    CAST(coalesce(sum(opening) FILTER (side = 'o'), 0) AS DECIMAL(28, 2)) AS opening_limit,
    CAST(coalesce(sum(closing) FILTER (side = 'c'), 0) AS DECIMAL(28, 2)) AS closing_limit
FROM (
    SELECT *, was AS kind, 'o' AS side FROM compared WHERE was IS NOT NULL
    UNION ALL SELECT *, now, 'c' FROM compared WHERE now IS NOT NULL
)
GROUP BY ends, kind
