WITH loads AS (SELECT DISTINCT year(loaded_at)::INT AS load_year FROM shop_orders),
activity AS (
    SELECT load_year, customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY load_year, customer_id))::DATE AS cohort_month
    FROM shop_orders JOIN loads ON year(loaded_at) <= load_year WHERE customer_id IS NOT NULL
),
sizes AS (SELECT load_year, cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT load_year, cohort_month, date_diff('month', cohort_month, order_date)::INT AS period_no,
       count(DISTINCT customer_id) AS n_active, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM activity JOIN sizes USING (load_year, cohort_month) GROUP BY load_year, cohort_month, period_no, cohort_size
