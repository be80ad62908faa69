WITH customers AS (SELECT DISTINCT * FROM shop_customers),
orders AS (SELECT DISTINCT * FROM shop_orders),
order_values AS (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS order_value FROM shop_order_lines GROUP BY order_id
)
SELECT customer_id, count(order_id) AS n_orders, coalesce(sum(order_value), 0)::DOUBLE AS order_ltv,
       coalesce(sum(payment_value), 0)::DOUBLE AS payment_ltv
FROM customers LEFT JOIN orders USING (customer_id) LEFT JOIN order_values USING (order_id) GROUP BY customer_id
