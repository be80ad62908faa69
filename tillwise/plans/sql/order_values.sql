SELECT order_id, count(*) AS n_lines, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS order_value,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount, bool_or(promo_id IS NOT NULL) AS had_promo
FROM shop_order_lines GROUP BY order_id
