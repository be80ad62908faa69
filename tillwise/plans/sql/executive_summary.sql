WITH ledger AS (SELECT DISTINCT * FROM shop_daily_ledger),
counted AS (
    SELECT customer_id, acquisition_channel, age_group, count(DISTINCT order_id) AS n_orders
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
)
SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, coalesce(sum(cogs), 0)::DOUBLE AS total_cogs,
       total_revenue - total_cogs AS gross_profit, gross_profit / nullif(total_revenue, 0) AS gross_margin,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS n_orders,
       (SELECT count(*) FROM counted) AS n_customers,
       (SELECT coalesce(sum(quantity * unit_price), 0)::DOUBLE / nullif(count(DISTINCT order_id), 0)
        FROM shop_order_lines) AS mean_order_value,
       (SELECT count(*) FROM shop_returns) / (SELECT nullif(count(*), 0) FROM shop_order_lines) AS return_rate,
       (SELECT avg(rating) FROM shop_reviews) AS mean_rating,
       (SELECT count(*) FROM shop_promotions) AS n_promotions,
       (SELECT avg((promo_id IS NOT NULL)::INT) FROM shop_order_lines) AS promo_usage_rate,
       (SELECT avg((counted.n_orders > 1)::INT) FROM counted) AS repeat_rate,
       (SELECT coalesce(sum(refund_amount), 0)::DOUBLE FROM shop_returns) AS total_refund,
       (SELECT avg(fill_rate) FROM shop_inventory) AS mean_fill_rate,
       (SELECT avg(stockout_flag) FROM shop_inventory) AS stockout_rate,
       (SELECT coalesce(sum(sessions), 0)::BIGINT FROM shop_web_traffic) AS total_sessions
FROM ledger
