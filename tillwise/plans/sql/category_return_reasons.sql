WITH products AS (SELECT DISTINCT * FROM shop_products)
SELECT category, return_reason, count(*) AS n_returns,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS reason_share,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, return_reason)::INT AS reason_rank
FROM shop_returns JOIN products USING (product_id)
WHERE category IS NOT NULL AND return_reason IS NOT NULL GROUP BY category, return_reason
