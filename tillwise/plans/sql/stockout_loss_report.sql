WITH products AS (SELECT DISTINCT * FROM shop_products),
losses AS (
    SELECT stock.category,
           coalesce(sum(units_sold * price * stockout_days) FILTER (stockout_days > 0), 0)::DOUBLE / 30 AS revenue_lost,
           coalesce(sum(stockout_flag), 0)::BIGINT AS stockout_months, avg(stockout_flag) AS stockout_rate,
           avg(stockout_days) AS mean_stockout_days
    FROM shop_inventory stock LEFT JOIN products USING (product_id) WHERE stock.category IS NOT NULL GROUP BY ALL
)
SELECT *, revenue_lost / nullif(sum(revenue_lost) OVER (), 0) AS loss_share,
       row_number() OVER (ORDER BY revenue_lost DESC, category)::INT AS loss_rank, revenue_lost / 10 AS annual_loss,
       0.1 * annual_loss AS annual_recovery, 0.05 * annual_loss AS annual_holding_cost,
       coalesce(revenue_lost >= median(revenue_lost) OVER () AND stockout_rate >= median(stockout_rate) OVER (), false)
           AS is_priority
FROM losses
