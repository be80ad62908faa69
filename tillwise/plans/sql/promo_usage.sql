WITH labelled AS (
    SELECT *, CASE WHEN promo_id IS NULL THEN 'no_promo' ELSE 'promo' END AS line_group FROM shop_order_lines
    UNION ALL SELECT *, 'all' FROM shop_order_lines
)
SELECT line_group, count(*) AS n_lines, count(*) / (SELECT count(*) FROM shop_order_lines) AS line_share,
       avg(quantity) AS mean_quantity, avg(quantity * unit_price) AS mean_revenue,
       coalesce(sum(quantity * unit_price), 0)::DOUBLE AS total_revenue,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
       total_discount / nullif(total_revenue, 0) AS discount_share
FROM labelled GROUP BY line_group
