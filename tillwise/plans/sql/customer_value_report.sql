WITH customers AS (SELECT DISTINCT * FROM shop_customers),
orders AS (SELECT DISTINCT * FROM shop_orders),
buyers AS (
    SELECT customer_id, count(*) AS n_orders, coalesce(sum(payment_value), 0) AS paid
    FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
channels AS (
    SELECT coalesce(acquisition_channel, 'Unknown') AS acquisition_channel, count(*) AS n_customers,
           avg(coalesce(paid, 0)) AS mean_ltv, median(coalesce(paid, 0)::DOUBLE) AS median_ltv,
           coalesce(sum(paid), 0)::DOUBLE AS total_ltv, count(*) FILTER (n_orders > 1) / count(*) AS repeat_rate
    FROM customers LEFT JOIN buyers USING (customer_id) GROUP BY 1
)
SELECT *, mean_ltv >= median(mean_ltv) OVER () AS high_ltv, repeat_rate >= median(repeat_rate) OVER () AS high_repeat,
       (SELECT avg(paid) FROM buyers) AS buyer_mean_ltv,
       (SELECT 0.15 * first(n_customers ORDER BY mean_ltv, acquisition_channel) * (max(mean_ltv) - min(mean_ltv))
        FROM channels) AS reallocation_gain
FROM channels
