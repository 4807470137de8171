SELECT customer_id, company_name, coalesce(array_to_string(industries, ';'), '') AS industries, source_file
FROM file_customers
