SELECT (industry, if(recent, 'recent', 'baseline')) AS industry_and_period, list(amount) AS amounts
FROM period_orders GROUP BY ALL
