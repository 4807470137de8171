-- Steps that the statements in this folder build on. They are written for clarity, not for speed.
WITH orders AS (SELECT DISTINCT ON (order_id) * FROM live_orders),
clock AS (SELECT max(enqueued_at) AS now FROM live_orders),
measurable AS (SELECT * FROM orders WHERE ordered_at IS NOT NULL AND isfinite(amount)),
lines AS (
    SELECT order_id, customer_id, ordered_at, line_no::INT AS line_no, line.product_id, line.volume,
           CASE WHEN isfinite(line.price) THEN line.price END AS price
    FROM (SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no FROM orders)
),
catalog AS (
    SELECT product_id, product_name, CASE WHEN isfinite(price) THEN price END AS list_price FROM product_catalog
),
memberships AS (
    SELECT DISTINCT * FROM (SELECT customer_id, unnest(specialized_industries) AS industry FROM customer_master)
    WHERE industry <> ''
),
periods AS (
    SELECT order_id, ordered_at > now - INTERVAL 1 DAY AS recent
    FROM orders, clock WHERE ordered_at > now - INTERVAL 31 DAY AND ordered_at <= now
),
industry_orders AS (SELECT * FROM measurable JOIN memberships USING (customer_id)),
period_orders AS (SELECT * FROM industry_orders JOIN periods USING (order_id)),
changes AS (
    SELECT industry, count(*) FILTER (NOT recent) AS baseline_orders, count(*) FILTER (recent) AS recent_orders,
           avg(amount) FILTER (NOT recent) AS past_30_days_avg_price,
           avg(amount) FILTER (recent) AS last_24_hours_avg_price,
           last_24_hours_avg_price / nullif(past_30_days_avg_price, 0) - 1 AS change_in_24_hours
    FROM period_orders GROUP BY industry
),
ranking AS (
    SELECT row_number() OVER (ORDER BY round(abs(change_in_24_hours), 10) DESC, industry)::INT AS rank_no,
           * EXCLUDE (baseline_orders, recent_orders)
    FROM changes WHERE change_in_24_hours IS NOT NULL QUALIFY rank_no <= 3
),

-- CSV: a line break or comma separates only where an even number of quotes precedes it.
csv_files AS (SELECT 'customers' AS dataset, * FROM customer_files UNION ALL SELECT 'products', * FROM product_files),
csv_lines AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY dataset, file_path ORDER BY n) - quotes) % 2 = 0 AS starts
    FROM (
        SELECT *, len(line) - len(replace(line, '"', '')) AS quotes
        FROM (SELECT dataset, file_path, landed_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
              FROM (SELECT *, string_split(csv_text, chr(10)) AS parts FROM csv_files))
    )
),
csv_texts AS (
    SELECT dataset, file_path, landed_at, position,
           regexp_replace(string_agg(line, chr(10) ORDER BY n), '\r$', '') AS text
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY dataset, file_path ORDER BY n) AS position FROM csv_lines)
    GROUP BY ALL
),
csv_records AS (
    SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file - 1 AS record_no
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
        FROM csv_texts WHERE text <> ''
    )
    WINDOW in_file AS (PARTITION BY dataset, file_path ORDER BY position)
),
customer_records AS (
    SELECT file_path, landed_at, record_no, fields[list_position(header, 'customer_id')] AS customer_id,
           fields[list_position(header, 'company_name')] AS company_name,
           fields[list_position(header, 'specialized_industries')] AS specialized_industries
    FROM csv_records
    WHERE dataset = 'customers' AND record_no > 0 AND customer_id || company_name || specialized_industries IS NOT NULL
),

-- Cleansing, for raw rows and for CSV records alike.
cleansed AS (
    SELECT * EXCLUDE (pieces),
           list_filter(pieces, lambda piece, n: piece <> '' AND list_position(pieces, piece) = n) AS industries
    FROM (
        SELECT is_raw, source_file, landed_at, record_id, trim(customer_id, blank) AS customer_id,
               trim(coalesce(company_name, ''), blank) AS company_name,
               (coalesce(company_name, ''), coalesce(specialized_industries, '')) AS as_stored,
               list_transform(string_split(coalesce(specialized_industries, ''), ';'), lambda piece: trim(piece, blank))
                   AS pieces
        FROM (SELECT true AS is_raw, * FROM raw_customers
              UNION ALL BY NAME
              SELECT false AS is_raw, file_path AS source_file, record_no AS record_id, * FROM customer_records),
             (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blank)
    )
    WHERE customer_id <> ''
),
cleansed_raw AS (SELECT * FROM cleansed WHERE is_raw),
file_customers AS (
    SELECT * FROM cleansed ANTI JOIN customer_master USING (customer_id) WHERE NOT is_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, source_file, record_id) = 1
),
master_texts AS (
    SELECT customer_id, company_name, coalesce(array_to_string(specialized_industries, ';'), '') AS industries
    FROM customer_master
),
price_records AS (
    SELECT * REPLACE (try_cast(price AS DOUBLE) AS price) FROM raw_products AS raw
    WHERE product_id <> '' AND regexp_full_match(raw.price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(raw.price AS DOUBLE))
),

-- Order JSON, decoded once per distinct text.
message_texts AS (SELECT *, try(decode(payload)) AS text FROM order_messages),
repair_texts AS (SELECT *, try(decode(payload)) AS text FROM message_repairs),
documents AS (
    SELECT text, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM (SELECT text FROM message_texts UNION SELECT text FROM repair_texts
          UNION SELECT line_text FROM order_file_lines)
),
parsed AS (
    SELECT text,
           CASE WHEN json_type(doc, 'order_id') = 'VARCHAR' THEN doc ->> 'order_id' END AS order_id,
           CASE WHEN json_type(doc, 'customer_id') = 'VARCHAR' THEN doc ->> 'customer_id' END AS customer_id,
           try_cast(doc ->> 'amount' AS DOUBLE) AS amount,
           regexp_extract(doc ->> 'timestamp',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['local', 'sign', 'hours', 'minutes']) AS time,
           CASE WHEN json_type(doc, 'order_lines') = 'ARRAY' THEN list_transform(
               json_extract(doc, '$.order_lines[*]'),
               lambda line: {
                   'named': coalesce(json_type(line, 'product_id') = 'VARCHAR', false),
                   'volume': CASE WHEN json_type(line, 'volume') <> 'VARCHAR'
                                       OR regexp_full_match(line ->> 'volume', ' *[+-]?\d+ *')
                                  THEN try_cast(trunc(try_cast(line ->> 'volume' AS DOUBLE)) AS INT) END,
                   'price': try_cast(line ->> 'price' AS DOUBLE)}) END AS entries
    FROM documents
),
decoded AS (
    SELECT text, order_id, customer_id,
           try_cast(time.local AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(time.sign || time.hours AS INT) * 60 + try_cast(time.sign || time.minutes AS INT),
               0)) AS ordered_at,
           amount, len(entries)::INT AS line_count,
           coalesce(list_sum([line.volume FOR line IN entries]), 0)::BIGINT AS total_volume,
           coalesce(list_sum([line.volume * line.price FOR line IN entries]), 0) AS lines_value
    FROM parsed
    WHERE order_id <> '' AND customer_id <> '' AND isfinite(amount) AND ordered_at IS NOT NULL
      AND len([1 FOR line IN entries IF line.named AND line.volume IS NOT NULL AND isfinite(line.price)]) = len(entries)
),
valid_messages AS (SELECT * FROM message_texts JOIN decoded USING (text)),
valid_lines AS (SELECT * FROM order_file_lines JOIN decoded ON text = line_text),
message_orders AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY enqueued_at, partition_id, offset_no) = 1
),
history_orders AS (
    SELECT * FROM valid_lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_path, line_no) = 1
)
