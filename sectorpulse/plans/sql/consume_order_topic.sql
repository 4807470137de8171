SELECT partition_id, offset_no,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'error' ELSE 'received' END
           AS status,
       nullif(text, '') AS message_text, coalesce(octet_length(payload), 0) AS byte_count
FROM message_texts
