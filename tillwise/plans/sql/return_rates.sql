WITH products AS (SELECT DISTINCT * FROM shop_products),
movements AS (
    SELECT product_id, true AS sold FROM shop_order_lines UNION ALL SELECT product_id, false FROM shop_returns
),
labelled AS (
    SELECT product_id, 'category' AS dimension, category AS label FROM products WHERE category IS NOT NULL
    UNION ALL SELECT product_id, 'size', size_label FROM products WHERE size_label IN ('S', 'M', 'L', 'XL')
)
SELECT dimension, label, count(*) FILTER (sold) AS n_lines, count(*) FILTER (NOT sold) AS n_returns,
       n_returns / nullif(n_lines, 0) AS return_rate
FROM movements JOIN labelled USING (product_id) GROUP BY dimension, label
