WITH orders AS (SELECT DISTINCT * FROM shop_orders),
order_values AS (
    SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS order_value FROM shop_order_lines GROUP BY order_id
),
devices AS (
    SELECT device_type, count(*) AS n_orders, avg(order_value) AS mean_order_value
    FROM orders LEFT JOIN order_values USING (order_id) WHERE device_type IS NOT NULL GROUP BY device_type
),
visited AS (
    SELECT devices.*, coalesce(sum(sessions), 0)::BIGINT AS sessions,
           coalesce(sum(unique_visitors), 0)::BIGINT AS visitors
    FROM devices LEFT JOIN shop_device_traffic USING (device_type) GROUP BY ALL
),
rated AS (SELECT *, n_orders / nullif(visitors, 0) AS conversion_rate FROM visited)
SELECT *, visitors != 0 AND row_number() OVER (ORDER BY conversion_rate DESC NULLS LAST, device_type) = 1 AS is_best,
       visitors != 0 AND row_number() OVER (ORDER BY conversion_rate NULLS LAST, device_type) = 1 AS is_worst,
       max(conversion_rate) OVER () - conversion_rate AS conversion_gap,
       sessions * conversion_gap AS extra_orders, extra_orders * mean_order_value AS revenue_uplift
FROM rated
