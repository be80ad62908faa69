WITH activity AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_orders WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS period_no,
           count(DISTINCT customer_id) AS n_active, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
    FROM activity JOIN sizes USING (cohort_month) GROUP BY cohort_month, period_no, cohort_size
)
SELECT avg(retention) FILTER (period_no = 1) AS retention_1, avg(retention) FILTER (period_no = 3) AS retention_3,
       avg(retention) FILTER (period_no = 6) AS retention_6, avg(retention) FILTER (period_no = 12) AS retention_12
FROM cells
