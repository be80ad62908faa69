WITH months AS (
    SELECT category, date_trunc('month', snapshot_date)::DATE AS month_start, avg(stockout_flag) AS stockout_rate,
           avg(fill_rate) AS mean_fill_rate
    FROM shop_inventory WHERE category IS NOT NULL GROUP BY ALL
)
SELECT *, (mean_fill_rate + lag(mean_fill_rate) OVER in_order + lag(mean_fill_rate, 2) OVER in_order) / 3 AS fill_3m,
       coalesce(stockout_rate > 0.3, false) AS stockout_alert, coalesce(round(fill_3m, 9) < 0.9, false) AS fill_alert
FROM months WINDOW in_order AS (PARTITION BY category ORDER BY month_start)
