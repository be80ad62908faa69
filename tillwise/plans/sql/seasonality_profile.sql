WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
buckets AS (
    SELECT *, 'month' AS dimension, month(sales_date)::INT AS bucket FROM series
    UNION ALL SELECT *, 'weekday', (isodow(sales_date) - 1)::INT FROM series
),
profile AS (
    SELECT store_id, dimension, bucket, count(*) AS n_days,
           sum(revenue * 10000)::DOUBLE / count(*) / 10000 AS mean_revenue,
           coalesce(sum(cogs), 0)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS cost_ratio
    FROM buckets GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY store_id, dimension ORDER BY mean_revenue DESC, bucket) = 1 AS is_peak,
       row_number() OVER (PARTITION BY store_id, dimension ORDER BY mean_revenue, bucket) = 1 AS is_low,
       CASE WHEN dimension = 'weekday' THEN
           mean_revenue / nullif(avg(mean_revenue) FILTER (bucket < 5) OVER (PARTITION BY store_id, dimension), 0) - 1
       END AS workday_lift
FROM profile
