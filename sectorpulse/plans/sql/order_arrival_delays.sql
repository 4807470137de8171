SELECT enqueued_at::DATE AS arrival_date, count(*) AS order_count, count(*) FILTER (delay < 0) AS future_count,
       count(*) FILTER (delay > 3600000000) AS over_hour_count, count(*) FILTER (delay > 86400000000) AS over_day_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_micros,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_micros, max(delay) AS max_delay_micros
FROM (SELECT enqueued_at, epoch_us(enqueued_at) - epoch_us(ordered_at) AS delay FROM orders)
WHERE delay IS NOT NULL GROUP BY 1
