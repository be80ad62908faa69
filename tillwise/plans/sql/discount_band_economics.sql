WITH promoted AS (
    SELECT order_id, quantity * unit_price AS revenue, discount_amount,
           list_min([edge FOR edge IN [10, 20, 30, 50, 100] IF discount_value <= edge]) AS band_top
    FROM shop_order_lines JOIN shop_promotions USING (promo_id)
    WHERE promo_type = 'percentage' AND discount_value > 0 AND discount_value <= 100
),
bands AS (
    SELECT band_top, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, avg(revenue) AS mean_revenue,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
           coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
           total_revenue - total_discount AS net_revenue,
           100 * net_revenue / nullif(total_revenue, 0) AS net_margin_pct,
           avg(revenue::DOUBLE / nullif(discount_amount + 1, 0)::DOUBLE) AS mean_roi
    FROM promoted GROUP BY band_top
)
SELECT *, row_number() OVER (ORDER BY net_revenue DESC, band_top) = 1 AS is_best,
       CASE WHEN is_best
           THEN sum(n_lines) OVER () * (mean_revenue - total_discount / n_lines) - sum(net_revenue) OVER ()
       END AS shift_gain
FROM bands
