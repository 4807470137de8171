SELECT *, false AS is_new FROM master_texts
UNION ALL
SELECT customer_id, company_name, coalesce(array_to_string(industries, ';'), ''), true
FROM cleansed_raw ANTI JOIN customer_master USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, record_id) = 1
