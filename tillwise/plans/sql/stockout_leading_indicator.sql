WITH months AS (
    SELECT category, date_trunc('month', snapshot_date) AS month_start, round(avg(fill_rate), 13) AS filled,
           avg(stockout_flag) AS stockout,
           lead(avg(stockout_flag)) OVER (PARTITION BY category ORDER BY month_start) AS ahead
    FROM shop_inventory WHERE category IS NOT NULL GROUP BY category, month_start
)
SELECT category, count(*) AS n_months,
       CASE WHEN min(filled) < max(filled) AND min(stockout) < max(stockout) THEN corr(filled, stockout) END
           AS r_fill_stockout,
       CASE WHEN min(filled) < max(filled) AND min(ahead) < max(ahead) THEN corr(filled, ahead) END AS r_fill_next,
       CASE WHEN min(stockout) < max(stockout) AND min(ahead) < max(ahead) THEN corr(stockout, ahead) END
           AS r_stockout_next,
       CASE WHEN min(filled) < max(filled) THEN regr_slope(ahead, filled) END AS slope,
       CASE WHEN min(filled) < max(filled) THEN regr_intercept(ahead, filled) END AS intercept
FROM months WHERE filled + stockout + ahead IS NOT NULL GROUP BY category
