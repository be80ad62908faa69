SELECT promo_id, row_number() OVER (ORDER BY coalesce(sum(discount_amount), 0) DESC, promo_id)::INT AS spend_rank,
       promo_name, promo_type, count(*) AS n_lines, coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount
FROM shop_order_lines LEFT JOIN shop_promotions USING (promo_id)
WHERE promo_id IS NOT NULL GROUP BY promo_id, promo_name, promo_type QUALIFY spend_rank <= 10
