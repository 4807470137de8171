WITH contents AS (
    SELECT dataset, file_path, header, count(*) - 1 AS records, count(*) FILTER (len(fields) < len(header)) AS short
    FROM csv_records GROUP BY ALL
)
SELECT dataset, file_path,
       CASE WHEN csv_text = '' THEN 'empty'
            WHEN dataset = 'customers' AND header @> ['customer_id', 'company_name', 'specialized_industries'] THEN 'ok'
            WHEN dataset = 'products' AND header @> ['product_id', 'product_name', 'price'] THEN 'ok'
            ELSE 'bad_header' END AS status,
       coalesce(records, 0) AS record_count, coalesce(short, 0) AS short_count,
       nullif(first(file_path) OVER (PARTITION BY dataset, csv_text ORDER BY landed_at, file_path), file_path)
           AS copy_of
FROM csv_files LEFT JOIN contents USING (dataset, file_path)
