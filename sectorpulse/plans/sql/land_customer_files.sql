SELECT customer_id, company_name, specialized_industries, first(file_path ORDER BY landed_at, file_path) AS source_file
FROM customer_records
ANTI JOIN (SELECT coalesce(COLUMNS('customer_id|company_name|specialized_industries'), '') FROM raw_customers)
    USING (customer_id, company_name, specialized_industries)
GROUP BY ALL
