WITH products AS (SELECT DISTINCT * FROM shop_products),
labelled AS (
    SELECT *, 'category' AS dimension, category AS label FROM products
    UNION ALL SELECT *, 'segment', segment FROM products
),
listed AS (
    SELECT dimension, label, count(*) AS n_products,
           avg((price - cogs)::DOUBLE / nullif(price, 0)::DOUBLE) AS catalog_margin
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL
),
sold AS (
    SELECT dimension, label, sum(quantity * unit_price) AS amount
    FROM labelled JOIN shop_order_lines USING (product_id) GROUP BY ALL
)
SELECT dimension, label, n_products, coalesce(amount, 0)::DOUBLE AS revenue,
       revenue / nullif(sum(amount) OVER (PARTITION BY dimension), 0)::DOUBLE AS revenue_share, catalog_margin
FROM listed LEFT JOIN sold USING (dimension, label)
