WITH wanted(dataset, names) AS (
    VALUES ('customers', ['customer_id', 'company_name', 'specialized_industries']),
           ('products', ['product_id', 'product_name', 'price'])
),
files AS (
    SELECT dataset, file_path, csv_text <> '' AND NOT coalesce(list_has_all(header, names), false) AS is_bad
    FROM csv_files JOIN wanted USING (dataset)
    LEFT JOIN (SELECT dataset, file_path, header FROM csv_records WHERE record_no = 0) USING (dataset, file_path)
    UNION SELECT 'orders', file_path, false FROM order_file_lines
),
triples AS (
    SELECT *, list_transform(names, lambda name: fields[list_position(header, name)]) AS triple
    FROM csv_records JOIN wanted USING (dataset) WHERE record_no > 0
),
records AS (
    SELECT dataset, file_path, landed_at, record_no,
           CASE WHEN list_count(triple) = 3 AND (dataset = 'customers' OR isfinite(try_cast(triple[3] AS DOUBLE))
               AND regexp_full_match(triple[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN triple END AS key
    FROM triples
    UNION ALL
    SELECT 'orders', file_path, NULL, line_no, CASE WHEN order_id IS NOT NULL THEN [order_id] END
    FROM order_file_lines LEFT JOIN decoded ON text = line_text WHERE NOT regexp_full_match(line_text, '[ \t-\r]*')
),
held AS (
    SELECT DISTINCT dataset, list_transform(triple, lambda value: coalesce(value, '')) AS key, true AS is_held
    FROM (SELECT 'customers' AS dataset, [customer_id, company_name, specialized_industries] AS triple
          FROM raw_customers
          UNION ALL SELECT 'products', [product_id, product_name, price] FROM raw_products)
),
judged AS (
    SELECT *, is_held IS NULL
              AND row_number() OVER (PARTITION BY dataset, key ORDER BY landed_at, file_path, record_no) = 1 AS is_new
    FROM records LEFT JOIN held USING (dataset, key)
)
SELECT dataset, file_path,
       CASE WHEN is_bad THEN 'bad_header' WHEN count(record_no) = 0 THEN 'empty' ELSE 'read' END AS status,
       count(record_no) AS record_count, count(key) FILTER (is_new) AS added_count,
       count(key) FILTER (NOT is_new) AS duplicate_count, count(record_no) - count(key) AS rejected_count
FROM files LEFT JOIN judged USING (dataset, file_path) GROUP BY dataset, file_path, is_bad
