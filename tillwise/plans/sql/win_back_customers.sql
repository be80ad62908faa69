WITH orders AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL)
),
buyers AS (
    SELECT customer_id, max(order_date) AS last_order, count(*) AS n_orders,
           coalesce(sum(payment_value), 0)::DOUBLE AS payment_ltv,
           (SELECT quantile_cont(gap, 0.75) FROM orders) AS threshold_days,
           (SELECT max(order_date) FROM shop_orders) AS as_of
    FROM orders GROUP BY customer_id
)
SELECT customer_id, last_order, (as_of - last_order)::INT AS days_silent, n_orders, payment_ltv, threshold_days, as_of
FROM buyers WHERE as_of - last_order > threshold_days
