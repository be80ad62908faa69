WITH orders AS (SELECT DISTINCT * FROM shop_orders),
products AS (SELECT DISTINCT * FROM shop_products),
sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, count(*) AS lines
    FROM shop_order_lines JOIN orders USING (order_id) JOIN products USING (product_id) GROUP BY ALL
),
returned AS (
    SELECT category, date_trunc('month', return_date)::DATE AS month_start, count(*) AS received
    FROM shop_returns JOIN products USING (product_id) GROUP BY ALL
),
grid AS (
    SELECT category, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sold JOIN returned USING (category, month_start) GROUP BY category
)
SELECT category, month_start, coalesce(lines, 0) AS n_lines, coalesce(received, 0) AS n_returns,
       received / lines AS return_rate
FROM grid LEFT JOIN sold USING (category, month_start) LEFT JOIN returned USING (category, month_start)
