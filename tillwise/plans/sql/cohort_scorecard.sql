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
leaders AS (
    SELECT first(cohort_month ORDER BY retention DESC, cohort_month) AS leader FROM recent
    WHERE period_no IN (SELECT DISTINCT period_no FROM cells ORDER BY period_no LIMIT 25) GROUP BY period_no
),
cards AS (
    SELECT cohort_month, cohort_size, max(retention) FILTER (period_no = 1) AS retention_1,
           max(retention) FILTER (period_no = 12) AS retention_12
    FROM recent GROUP BY ALL
),
years AS (
    SELECT year(cohort_month) AS cohort_year, avg(retention_1) AS yearly FROM cards WHERE retention_1 IS NOT NULL
    GROUP BY ALL
)
SELECT cards.*, retention_1 - retention_12 AS dropoff,
       CASE WHEN retention_1 IS NOT NULL THEN row_number() OVER (ORDER BY retention_1 DESC, cohort_month)::INT END
           AS best_rank,
       CASE WHEN retention_1 IS NOT NULL THEN row_number() OVER (ORDER BY retention_1, cohort_month)::INT END
           AS worst_rank,
       (SELECT count(*) FROM leaders WHERE leader = cohort_month)::INT AS n_best_periods, yearly AS year_retention_1,
       (SELECT coalesce(arg_max(yearly, cohort_year) - arg_min(yearly, cohort_year) > 1e-12, false) FROM years)
           AS improving
FROM cards LEFT JOIN years ON cohort_year = year(cohort_month)
