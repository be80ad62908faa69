WITH counted AS (
    SELECT customer_id, acquisition_channel, age_group, count(DISTINCT order_id) AS n_orders
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
),
labelled AS (
    SELECT 'all' AS dimension, 'all' AS label, n_orders FROM counted
    UNION ALL SELECT 'acquisition_channel', acquisition_channel, n_orders FROM counted
    UNION ALL SELECT 'age_group', age_group, n_orders FROM counted
)
SELECT dimension, label, count(*) AS n_customers, avg((n_orders > 1)::INT) AS repeat_rate,
       avg((n_orders = 1)::INT) AS one_time_rate, avg(n_orders) AS mean_orders
FROM labelled WHERE label IS NOT NULL GROUP BY ALL
