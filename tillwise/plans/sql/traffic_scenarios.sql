WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
visits AS (
    SELECT store_id, traffic_date AS sales_date, coalesce(sum(sessions), 0) AS sessions,
           coalesce(sum(unique_visitors), 0) AS unique_visitors, coalesce(sum(page_views), 0) AS page_views
    FROM shop_web_traffic GROUP BY ALL
),
shared AS (SELECT * FROM series JOIN visits USING (store_id, sales_date)),
pairs AS (
    SELECT store_id, revenue::DOUBLE AS y, lag(sessions) OVER (PARTITION BY store_id ORDER BY sales_date) AS x
    FROM shared QUALIFY x IS NOT NULL
),
scenarios AS (
    SELECT store_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, avg(x) AS usual_sessions,
           unnest([-30, -20, -10, 0, 10, 20, 30, 50]) AS change_pct
    FROM pairs GROUP BY store_id HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT store_id, change_pct, usual_sessions * (1 + change_pct / 100) AS new_sessions,
       intercept + slope * new_sessions AS predicted_revenue,
       slope * (new_sessions - usual_sessions) + 0 AS delta_revenue,
       CASE WHEN abs(slope) > 1e-12 THEN (10000000 - intercept) / slope END AS sessions_needed
FROM scenarios
