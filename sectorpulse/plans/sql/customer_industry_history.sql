WITH states AS (
    SELECT customer_id, coalesce(array_to_string(list_sort(industries), ';'), '') AS industries, landed_at
    FROM cleansed_raw QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, landed_at)
),
starts AS (
    SELECT * FROM states
    QUALIFY industries IS DISTINCT FROM lag(industries) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, industries, landed_at AS valid_from,
       lead(landed_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY customer_id ORDER BY landed_at)
