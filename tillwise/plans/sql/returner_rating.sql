WITH flagged AS (
    SELECT rating, EXISTS (
        SELECT 1 FROM shop_orders JOIN shop_returns USING (order_id) WHERE customer_id = shop_reviews.customer_id
    ) AS is_returner
    FROM shop_reviews WHERE rating IS NOT NULL
)
SELECT is_returner, count(*) AS n_reviews, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       stddev_samp(rating) AS std_rating,
       avg((rating = 1)::INT) AS share_1, avg((rating = 2)::INT) AS share_2, avg((rating = 3)::INT) AS share_3,
       avg((rating = 4)::INT) AS share_4, avg((rating = 5)::INT) AS share_5,
       (SELECT avg(rating) FILTER (NOT is_returner) - avg(rating) FILTER (is_returner) FROM flagged) AS rating_gap
FROM flagged GROUP BY is_returner
