WITH records AS (
    SELECT customer_id, landed_at, industries FROM cleansed_raw
    QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, landed_at)
),
attributed AS (
    SELECT unnest(CASE WHEN len(industries) > 0 THEN industries ELSE [''] END) AS industry, ordered_at, amount
    FROM measurable ASOF LEFT JOIN records ON measurable.customer_id = records.customer_id AND ordered_at >= landed_at
)
SELECT industry, ordered_at::DATE AS order_date, count(*) AS order_count, sum(amount) AS total_amount
FROM attributed GROUP BY ALL
