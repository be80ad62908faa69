WITH orders AS (SELECT DISTINCT * FROM shop_orders),
products AS (SELECT DISTINCT * FROM shop_products),
geography AS (SELECT DISTINCT * FROM shop_geography),
gaps AS (
    SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM orders WHERE customer_id IS NOT NULL QUALIFY gap IS NOT NULL
),
counted AS (
    SELECT customer_id, acquisition_channel, age_group, count(DISTINCT order_id) AS n_orders
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
),
movements AS (
    SELECT product_id, true AS sold FROM shop_order_lines UNION ALL SELECT product_id, false FROM shop_returns
),
candidates AS (
    SELECT 1 AS question, NULL::VARCHAR AS answer, quantile_cont(gap, 0.5) AS figure FROM gaps
    UNION ALL SELECT 2, segment, avg((price - cogs)::DOUBLE / nullif(price, 0)::DOUBLE) FROM products GROUP BY segment
    UNION ALL SELECT 3, return_reason, count(*) FROM shop_returns JOIN products USING (product_id)
              WHERE category = 'Streetwear' GROUP BY return_reason
    UNION ALL SELECT 4, traffic_source, avg(bounce_rate) FROM shop_web_traffic GROUP BY traffic_source
    UNION ALL SELECT 5, NULL, 100 * avg((promo_id IS NOT NULL)::INT) FROM shop_order_lines
    UNION ALL SELECT 6, age_group, avg(n_orders) FROM counted GROUP BY age_group
    UNION ALL SELECT 7, region_name, coalesce(sum(quantity * unit_price), 0)::DOUBLE
              FROM shop_order_lines JOIN orders USING (order_id) JOIN geography USING (zip) GROUP BY region_name
    UNION ALL SELECT 8, payment_method, count(*) FROM orders WHERE order_status = 'cancelled' GROUP BY payment_method
    UNION ALL SELECT 9, size_label, count(*) FILTER (NOT sold) / nullif(count(*) FILTER (sold), 0)
              FROM movements JOIN products USING (product_id) WHERE size_label IN ('S', 'M', 'L', 'XL')
              GROUP BY size_label
    UNION ALL SELECT 10, installments::VARCHAR, avg(payment_value) FROM orders GROUP BY installments
),
winners AS (
    SELECT * FROM candidates WHERE figure IS NOT NULL AND (answer IS NOT NULL OR question IN (1, 5))
    QUALIFY row_number() OVER (
        PARTITION BY question ORDER BY round(CASE WHEN question = 4 THEN figure ELSE -figure END, 12), answer
    ) = 1
)
SELECT * FROM (SELECT range::INT AS question FROM range(1, 11)) LEFT JOIN winners USING (question)
