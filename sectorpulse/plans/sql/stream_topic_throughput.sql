WITH seconds AS (
    SELECT date_trunc('second', enqueued_at) AS second_start, count(*) AS messages,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS bytes
    FROM order_messages GROUP BY 1
)
SELECT date_trunc('minute', second_start) AS minute_start, sum(messages)::BIGINT AS message_count,
       sum(bytes)::BIGINT AS byte_count, max(bytes) AS peak_second_bytes, max(bytes) / 1000000 AS capacity_share,
       sum(messages) > 10 AS over_target
FROM seconds GROUP BY 1
