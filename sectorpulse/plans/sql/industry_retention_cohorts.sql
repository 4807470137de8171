WITH weeks AS (
    SELECT industry, customer_id, date_trunc('week', ordered_at)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM orders JOIN memberships USING (customer_id) WHERE ordered_at IS NOT NULL
),
cohorts AS (SELECT industry, cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT industry, cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention
FROM weeks JOIN cohorts USING (industry, cohort_week) GROUP BY industry, cohort_week, week, cohort_size
