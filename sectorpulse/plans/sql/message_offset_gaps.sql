SELECT partition_id, offset_no + 1 AS first_missing, lead(offset_no) OVER in_order - 1 AS last_missing,
       last_missing - offset_no AS missing_count, enqueued_at AS before_at, lead(enqueued_at) OVER in_order AS after_at
FROM order_messages WINDOW in_order AS (PARTITION BY partition_id ORDER BY offset_no) QUALIFY missing_count > 0
