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
curve AS (SELECT *, abs(mean_retention - lag(mean_retention) OVER (ORDER BY period_no)) AS abs_change FROM points),
recent AS (
    SELECT * FROM cells WHERE cohort_month IN (SELECT cohort_month FROM sizes ORDER BY cohort_month DESC LIMIT 36)
),
order_values AS (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS order_value FROM shop_order_lines GROUP BY order_id
),
factors AS (
    SELECT period_no AS cliff_period, abs_change AS cliff_change, mean_retention AS cliff_retention,
           (SELECT avg(cohort_size) FROM sizes) AS mean_cohort_size,
           (SELECT avg(order_value) FROM order_values SEMI JOIN shop_orders USING (order_id)) AS mean_order_value,
           (SELECT count(*) FROM recent WHERE recent.period_no = curve.period_no) AS exposed
    FROM curve WHERE abs_change IS NOT NULL ORDER BY round(abs_change, 12) DESC, period_no LIMIT 1
)
SELECT * EXCLUDE (exposed), mean_cohort_size * cliff_retention * cliff_change AS churners,
       churners * mean_order_value AS monthly_risk, exposed AS n_cohorts, 12 * monthly_risk * exposed AS annual_risk
FROM factors
