SELECT coalesce(history.ordered_at, live.ordered_at, live.enqueued_at)::DATE AS order_date,
       count(*) - count(live.order_id) AS only_history, count(*) - count(history.order_id) AS only_live,
       count(*) FILTER (history.customer_id = live.customer_id AND abs(history.amount - live.amount) <= 0.005
                        AND history.line_count = len(live.order_lines)) AS agreeing,
       count(*) - only_history - only_live - agreeing AS differing
FROM history_orders AS history FULL JOIN orders AS live ON history.order_id = live.order_id GROUP BY 1
