WITH poor AS (
    SELECT product_id, count(rating) AS n_reviews, avg(rating) AS mean_rating, count(rating) > 10 AS qa_flag,
           (SELECT coalesce(sum(refund_amount), 0) FROM shop_returns WHERE product_id = shop_reviews.product_id)
               AS refund
    FROM shop_reviews WHERE product_id IS NOT NULL GROUP BY product_id HAVING avg(rating) < 3
)
SELECT * EXCLUDE (refund), refund::DOUBLE AS total_refund FROM poor
