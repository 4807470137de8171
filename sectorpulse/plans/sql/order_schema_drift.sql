WITH RECURSIVE nodes AS (
    SELECT partition_id, offset_no, enqueued_at::DATE AS arrival_date, '$' AS field_path, doc
    FROM message_texts JOIN documents USING (text) WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT partition_id, offset_no, arrival_date, field_path || coalesce('.' || key, '[]'), child
    FROM (
        SELECT *, unnest(json_keys(doc)) AS key,
               unnest(if(json_type(doc) = 'OBJECT', json_extract(doc, '$.*'), json_extract(doc, '$[*]'))) AS child
        FROM nodes WHERE json_type(doc) IN ('OBJECT', 'ARRAY')
    )
),
counts AS (
    SELECT arrival_date, field_path,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS value_count, count(DISTINCT (partition_id, offset_no)) AS message_count
    FROM (SELECT *, coalesce(json_type(doc), 'NULL') AS kind FROM nodes) GROUP BY ALL
)
SELECT *, message_count / max(message_count) OVER (PARTITION BY arrival_date) AS message_share,
       arrival_date = min(arrival_date) OVER (PARTITION BY field_path, json_type) AS is_new,
       regexp_full_match(field_path,
           '\$\.(order_id|customer_id|amount|timestamp|order_lines(\[\](\.(product_id|volume|price))?)?)'
       ) AS is_declared
FROM counts QUALIFY field_path <> '$'
