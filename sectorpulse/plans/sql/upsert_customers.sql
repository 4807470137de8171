WITH latest AS (
    SELECT customer_id, company_name, coalesce(array_to_string(industries, ';'), '') AS industries FROM cleansed_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, record_id DESC) = 1
)
SELECT latest.*,
       CASE WHEN old.customer_id IS NULL THEN 'inserted'
            WHEN old.company_name = latest.company_name AND old.industries = latest.industries THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM latest LEFT JOIN master_texts AS old USING (customer_id)
UNION ALL
SELECT *, 'unchanged' FROM master_texts ANTI JOIN latest USING (customer_id)
