WITH orders AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_source, count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS revenue,
       revenue / n_orders AS revenue_per_order
FROM orders LEFT JOIN shop_order_lines USING (order_id) WHERE order_source IS NOT NULL GROUP BY order_source
