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
recent AS (
    SELECT * FROM cells WHERE cohort_month IN (SELECT cohort_month FROM sizes ORDER BY cohort_month DESC LIMIT 36)
),
drops AS (
    SELECT cohort_month, early.retention - late.retention AS dropoff
    FROM recent early JOIN recent late USING (cohort_month) WHERE early.period_no = 1 AND late.period_no = 12
)
SELECT count(*) AS n_cohorts, avg(dropoff) AS mean_dropoff,
       first(cohort_month ORDER BY round(dropoff, 12), cohort_month) AS steadiest_cohort, min(dropoff) AS min_dropoff,
       first(cohort_month ORDER BY round(dropoff, 12) DESC, cohort_month) AS steepest_cohort,
       max(dropoff) AS max_dropoff
FROM drops
