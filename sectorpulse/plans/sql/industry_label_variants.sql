SELECT raw_label, count(*) AS entry_count, count(DISTINCT record_id) AS record_count,
       lower(regexp_replace(raw_label, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS label_key,
       first(raw_label) OVER (PARTITION BY label_key ORDER BY count(*) DESC, raw_label) AS usual_label
FROM (SELECT record_id, unnest(string_split(specialized_industries, ';')) AS raw_label FROM raw_customers)
GROUP BY raw_label
