SELECT 'curated.' || name AS table_name, time::DATE AS row_date, count(*) AS row_count, sum(value) AS control_total
FROM (
    SELECT 'industry_ranking' AS name, as_of AS time, last_24_hours_avg_price AS value FROM <stream_top_3_industries>
    UNION ALL SELECT 'industry_hourly', hour_start, total_amount FROM <stream_industry_hourly>
    UNION ALL SELECT 'customer_sessions', session_start, total_amount FROM <stream_customer_sessions>
    UNION ALL SELECT 'amount_alerts', enqueued_at, amount FROM <stream_amount_alerts>
    UNION ALL SELECT 'industry_history', valid_from, version_no FROM <customer_industry_history>
)
GROUP BY ALL
