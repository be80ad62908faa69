WITH discounts AS (
    SELECT order_id, bool_or(promo_id IS NOT NULL) AS promoted, coalesce(sum(discount_amount), 0) AS discount
    FROM shop_order_lines GROUP BY order_id
),
rated AS (SELECT * FROM shop_reviews JOIN discounts USING (order_id) WHERE rating IS NOT NULL),
buckets AS (
    SELECT 'promo' AS dimension, promoted::INT AS bucket, rating FROM rated
    UNION ALL
    SELECT 'discount', len([edge FOR edge IN [0, 50000, 200000, 500000] IF discount > edge])::INT, rating
    FROM rated WHERE discount > -1
)
SELECT dimension, bucket, count(*) AS n_reviews, avg(rating) AS mean_rating,
       quantile_cont(rating, 0.5) AS median_rating,
       mean_rating - max(mean_rating) FILTER (bucket = 0) OVER (PARTITION BY dimension) AS rating_diff
FROM buckets GROUP BY dimension, bucket
