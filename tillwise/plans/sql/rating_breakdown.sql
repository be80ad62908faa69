WITH orders AS (SELECT DISTINCT * FROM shop_orders),
products AS (SELECT DISTINCT * FROM shop_products),
customers AS (SELECT DISTINCT * FROM shop_customers),
purchases AS (
    SELECT rating, segment, device_type, order_source
    FROM shop_reviews JOIN products USING (product_id) JOIN orders USING (order_id)
),
labelled AS (
    SELECT 'all' AS dimension, 'all' AS label, rating FROM shop_reviews
    UNION ALL SELECT 'category', category, rating FROM shop_reviews JOIN products USING (product_id)
    UNION ALL SELECT 'segment', segment, rating FROM purchases
    UNION ALL SELECT 'device_type', device_type, rating FROM purchases
    UNION ALL SELECT 'order_source', order_source, rating FROM purchases
    UNION ALL SELECT 'age_group', age_group, rating FROM shop_reviews JOIN customers USING (customer_id)
    UNION ALL SELECT 'gender', gender, rating FROM shop_reviews JOIN customers USING (customer_id)
)
SELECT dimension, label, count(*) AS n_reviews, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       avg((rating = 1)::INT) AS share_1, avg((rating = 2)::INT) AS share_2, avg((rating = 3)::INT) AS share_3,
       avg((rating = 4)::INT) AS share_4, avg((rating = 5)::INT) AS share_5,
       max(mean_rating) OVER (PARTITION BY dimension) - min(mean_rating) OVER (PARTITION BY dimension) AS rating_gap
FROM labelled WHERE label IS NOT NULL AND rating IS NOT NULL GROUP BY dimension, label
