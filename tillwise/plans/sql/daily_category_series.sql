WITH orders AS (SELECT DISTINCT * FROM shop_orders),
products AS (SELECT DISTINCT * FROM shop_products),
sold AS (
    SELECT category, order_date AS sales_date, count(*) AS n_lines, sum(quantity * unit_price) AS revenue,
           sum(quantity * cogs) AS cogs
    FROM shop_order_lines JOIN orders USING (order_id) JOIN products USING (product_id)
    WHERE category IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM orders))::DATE
               AS sales_date
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT category, sales_date, coalesce(n_lines, 0) AS n_lines, coalesce(revenue, 0)::DOUBLE AS revenue,
       coalesce(cogs, 0)::DOUBLE AS cogs
FROM calendar LEFT JOIN sold USING (category, sales_date)
