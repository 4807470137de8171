SELECT customer_id, count(*) AS row_count, count(DISTINCT as_stored) AS variant_count,
       count(DISTINCT source_file) AS file_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM cleansed_raw GROUP BY customer_id HAVING count(*) > 1
