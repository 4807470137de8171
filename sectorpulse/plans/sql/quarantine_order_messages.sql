SELECT partition_id, offset_no, enqueued_at, coalesce(octet_length(payload), 0) AS byte_count
FROM order_messages ANTI JOIN valid_messages USING (partition_id, offset_no)
