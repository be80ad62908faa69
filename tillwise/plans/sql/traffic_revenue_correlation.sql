WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
visits AS (
    SELECT store_id, traffic_date AS sales_date, coalesce(sum(sessions), 0) AS sessions,
           coalesce(sum(unique_visitors), 0) AS unique_visitors, coalesce(sum(page_views), 0) AS page_views
    FROM shop_web_traffic GROUP BY ALL
),
shared AS (SELECT * FROM series JOIN visits USING (store_id, sales_date)),
measures AS (
    SELECT store_id, sales_date, unnest([1, 2, 3, 4]) AS place,
           unnest(['revenue', 'sessions', 'unique_visitors', 'page_views']) AS measure,
           unnest([revenue::DOUBLE, sessions, unique_visitors, page_views]) AS amount
    FROM shared
)
SELECT store_id, a.measure AS measure_a, b.measure AS measure_b, count(*) AS n_days,
       CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) THEN corr(a.amount, b.amount) END AS r
FROM measures a JOIN measures b USING (store_id, sales_date) WHERE a.place < b.place GROUP BY ALL
