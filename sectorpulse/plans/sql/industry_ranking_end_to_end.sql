WITH members AS (SELECT * FROM memberships UNION ALL SELECT customer_id, unnest(industries) FROM file_customers),
means AS (
    SELECT industry, avg(amount) FILTER (ordered_at <= now - INTERVAL 1 DAY) AS past_30_days_avg_price,
           avg(amount) FILTER (ordered_at > now - INTERVAL 1 DAY) AS last_24_hours_avg_price,
           last_24_hours_avg_price / nullif(past_30_days_avg_price, 0) - 1 AS change_in_24_hours
    FROM message_orders JOIN members USING (customer_id), (SELECT max(enqueued_at) AS now FROM order_messages)
    WHERE ordered_at > now - INTERVAL 31 DAY AND ordered_at <= now
    GROUP BY industry
)
SELECT row_number() OVER (ORDER BY round(abs(change_in_24_hours), 10) DESC, industry)::INT AS rank_no, *
FROM means WHERE change_in_24_hours IS NOT NULL QUALIFY rank_no <= 3
