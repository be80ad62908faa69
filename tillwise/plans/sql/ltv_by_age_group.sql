WITH customers AS (SELECT DISTINCT * FROM shop_customers),
orders AS (SELECT DISTINCT * FROM shop_orders),
lifetime AS (
    SELECT customer_id, age_group, coalesce(sum(quantity * unit_price), 0) AS ltv
    FROM customers LEFT JOIN orders USING (customer_id) LEFT JOIN shop_order_lines USING (order_id)
    WHERE age_group IS NOT NULL GROUP BY ALL
),
ages AS (
    SELECT age_group, count(*) AS n_customers, avg(ltv) AS mean_ltv, median(ltv::DOUBLE) AS median_ltv,
           row_number() OVER (ORDER BY mean_ltv DESC, age_group)::INT AS ltv_rank
    FROM lifetime GROUP BY age_group
)
SELECT *, max(mean_ltv) OVER () - min(mean_ltv) OVER () AS ltv_gap,
       0.2 * min(mean_ltv) OVER () * (SELECT n_customers FROM ages WHERE ltv_rank = 1) AS lift_gain
FROM ages
