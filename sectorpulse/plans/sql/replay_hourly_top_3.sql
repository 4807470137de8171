WITH hours AS (
    SELECT min(enqueued_at) AS earliest,
           unnest(generate_series(date_trunc('hour', min(enqueued_at)), max(enqueued_at), INTERVAL 1 HOUR))
               AS as_of_hour
    FROM live_orders
),
replayed AS (
    SELECT as_of_hour, industry,
           avg(amount) FILTER (ordered_at > as_of_hour - INTERVAL 1 DAY)
               / nullif(avg(amount) FILTER (ordered_at <= as_of_hour - INTERVAL 1 DAY), 0) - 1 AS change_in_24_hours
    FROM hours JOIN industry_orders ON ordered_at <= as_of_hour AND ordered_at > as_of_hour - INTERVAL 31 DAY
    WHERE as_of_hour >= earliest AND enqueued_at <= as_of_hour GROUP BY ALL
)
SELECT as_of_hour,
       row_number() OVER (PARTITION BY as_of_hour ORDER BY round(abs(change_in_24_hours), 10) DESC, industry)::INT
           AS rank_no,
       industry, change_in_24_hours
FROM replayed WHERE change_in_24_hours IS NOT NULL QUALIFY rank_no <= 3
