SELECT 'cleansed.customer' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customer_master)
      ON * EXCLUDE (row_count) INTO NAME column_name VALUE filled)
UNION ALL
SELECT 'curated.live_orders', column_name, row_count, row_count - filled
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM live_orders)
      ON * EXCLUDE (row_count) INTO NAME column_name VALUE filled)
