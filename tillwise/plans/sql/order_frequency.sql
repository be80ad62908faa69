WITH counted AS (
    SELECT customer_id, acquisition_channel, age_group, count(DISTINCT order_id) AS n_orders
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
)
SELECT least(n_orders, 15)::INT AS order_count, count(*) AS n_customers,
       count(*) / (SELECT count(*) FROM counted) AS customer_share
FROM counted GROUP BY order_count
