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
),
points AS (
    SELECT period_no, count(*) AS n_cohorts, avg(retention) AS mean_retention, stddev_samp(retention) AS std_retention
    FROM cells GROUP BY period_no ORDER BY period_no LIMIT 25
),
curve AS (SELECT *, abs(mean_retention - lag(mean_retention) OVER (ORDER BY period_no)) AS abs_change FROM points)
SELECT period_no, n_cohorts, mean_retention, std_retention,
       CASE WHEN std_retention IS NOT NULL THEN greatest(mean_retention - std_retention, 0) END AS band_low,
       mean_retention + std_retention AS band_high, abs_change,
       abs_change IS NOT NULL AND row_number() OVER (ORDER BY round(abs_change, 12) DESC NULLS LAST, period_no) = 1
           AS is_cliff
FROM curve
