WITH poor AS (
    SELECT product_id, count(rating) AS n_reviews, avg(rating) AS mean_rating, count(rating) > 10 AS qa_flag,
           (SELECT coalesce(sum(refund_amount), 0) FROM shop_returns WHERE product_id = shop_reviews.product_id)
               AS refund
    FROM shop_reviews WHERE product_id IS NOT NULL GROUP BY product_id HAVING avg(rating) < 3
)
SELECT count(*) AS n_reviews, min(review_date) AS first_review, max(review_date) AS last_review,
       avg(rating) AS mean_rating,
       count(DISTINCT order_id) / (SELECT nullif(count(DISTINCT order_id), 0) FROM shop_orders) AS coverage,
       (SELECT count(DISTINCT order_id) / 20 FROM shop_orders) AS extra_reviews,
       (SELECT count(*) FROM poor) AS n_poor_products, (SELECT count(*) FROM poor WHERE qa_flag) AS n_qa_products,
       (SELECT coalesce(sum(refund), 0)::DOUBLE FROM poor) AS poor_refund,
       (SELECT 0.3 * coalesce(sum(refund), 0)::DOUBLE FROM poor) AS refund_saving
FROM shop_reviews
