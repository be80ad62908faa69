WITH orders AS (SELECT DISTINCT * FROM shop_orders),
order_values AS (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS order_value FROM shop_order_lines GROUP BY order_id
),
devices AS (
    SELECT device_type, count(*) AS n_orders, coalesce(sum(order_value), 0)::DOUBLE AS revenue,
           avg(order_value) AS mean_order_value, count(*) / sum(count(*)) OVER () AS order_share
    FROM orders LEFT JOIN order_values USING (order_id) WHERE device_type IS NOT NULL GROUP BY device_type
),
allotted AS (
    SELECT *, order_share * (SELECT coalesce(sum(sessions), 0) FROM shop_web_traffic) AS est_sessions,
           order_share * (SELECT coalesce(sum(unique_visitors), 0) FROM shop_web_traffic) AS est_visitors
    FROM devices
)
SELECT *, n_orders / nullif(est_visitors, 0) AS conversion_rate,
       revenue / nullif(est_sessions, 0) AS revenue_per_session
FROM allotted
