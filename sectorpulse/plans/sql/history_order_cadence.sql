WITH firsts AS (SELECT file_path, arg_min(ordered_at, line_no) AS time FROM valid_lines GROUP BY file_path, order_id),
gaps AS (
    SELECT file_path, time::DATE AS order_date, count(*) OVER (PARTITION BY file_path, order_date) AS order_count,
           epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY file_path, order_date ORDER BY time) AS gap
    FROM firsts
)
SELECT file_path, order_date, order_count, 86400 / order_count AS expected_gap_seconds,
       min(gap) AS min_gap_micros, max(gap) AS max_gap_micros,
       count(*) FILTER (2 * gap * order_count NOT BETWEEN 86400000000 AND 3 * 86400000000) AS irregular_gaps
FROM gaps GROUP BY ALL
