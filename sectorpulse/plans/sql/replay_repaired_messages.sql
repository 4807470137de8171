WITH quarantined AS (
    SELECT partition_id, offset_no, enqueued_at
    FROM order_messages ANTI JOIN valid_messages USING (partition_id, offset_no)
),
resolving AS (
    SELECT * FROM repair_texts JOIN decoded USING (text) JOIN quarantined USING (partition_id, offset_no)
    QUALIFY row_number() OVER (PARTITION BY partition_id, offset_no ORDER BY repaired_at, repair_id) = 1
),
stored AS (
    SELECT order_id, repair_id AS loaded_by, customer_id, ordered_at, amount, line_count, enqueued_at
    FROM (FROM message_orders UNION ALL BY NAME FROM resolving)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY repaired_at NULLS FIRST, repair_id) = 1
),
counts AS (SELECT partition_id, offset_no, count(*) AS repairs FROM message_repairs GROUP BY ALL)
SELECT partition_id, offset_no, coalesce(repairs, 0) AS repair_count,
       CASE WHEN repair_id = loaded_by THEN 'loaded' WHEN repair_id IS NOT NULL THEN 'duplicate'
            WHEN repairs > 0 THEN 'still_invalid' ELSE 'waiting' END AS status,
       repair_id, stored.* EXCLUDE (loaded_by)
FROM quarantined
LEFT JOIN counts USING (partition_id, offset_no)
LEFT JOIN resolving USING (partition_id, offset_no)
LEFT JOIN stored ON stored.order_id = resolving.order_id
