WITH RECURSIVE passes AS (
    SELECT industry, list(amount) AS kept, count(*) AS size, 0 AS pass_no
    FROM period_orders WHERE NOT recent GROUP BY industry
    UNION ALL
    SELECT industry, [amount FOR amount IN kept IF abs(amount - mean) <= 4 * deviation] AS narrowed, size, pass_no + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE deviation > 0 AND len(narrowed) < len(kept)
)
SELECT industry, len(kept) AS kept_orders, size - len(kept) AS removed_orders, list_avg(kept) AS clipped_avg,
       list_max(kept) AS max_kept, pass_no AS round_count
FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY industry)
