WITH days AS (SELECT DISTINCT store_id, sales_date FROM shop_daily_ledger),
visits AS (
    SELECT store_id, traffic_date AS sales_date, lag(coalesce(sum(sessions), 0)::DOUBLE) OVER recent AS session_lag_1,
           lag(coalesce(sum(unique_visitors), 0)::DOUBLE) OVER recent AS visitors_lag_1,
           CASE WHEN count(avg(bounce_rate)) OVER recent = 7 THEN avg(avg(bounce_rate)) OVER recent END
               AS bounce_rate_7d
    FROM shop_web_traffic GROUP BY store_id, traffic_date
    WINDOW recent AS (PARTITION BY store_id ORDER BY traffic_date ROWS 6 PRECEDING)
),
campaigns AS (
    SELECT sales_date, count(discount_value)::INT AS n_active_promos,
           (coalesce(sum(stackable_flag), 0) > 0)::INT AS has_stackable_promo,
           coalesce(avg(discount_value), 0) AS promo_discount_avg
    FROM (SELECT DISTINCT sales_date FROM days) LEFT JOIN shop_promotions ON sales_date BETWEEN start_date AND end_date
    GROUP BY sales_date
),
stock AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, avg(fill_rate) AS avg_fill_rate,
           avg(stockout_flag) AS avg_stockout_flag, avg(overstock_flag) AS avg_overstock_flag,
           coalesce(sum(units_sold), 0)::DOUBLE AS total_units_sold
    FROM shop_inventory GROUP BY month_start
)
SELECT * EXCLUDE (month_start)
FROM days LEFT JOIN visits USING (store_id, sales_date) JOIN campaigns USING (sales_date)
LEFT JOIN stock ON month_start = date_trunc('month', sales_date)
