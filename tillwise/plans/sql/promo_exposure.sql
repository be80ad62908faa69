WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
days AS (
    SELECT *, (SELECT count(discount_value) FROM shop_promotions WHERE sales_date BETWEEN start_date AND end_date)
        AS active
    FROM series
),
buckets AS (
    SELECT store_id, 'month' AS dimension, month(sales_date) AS bucket, active, revenue FROM days
    UNION ALL SELECT store_id, 'weekday', isodow(sales_date) - 1, active, revenue FROM days
    UNION ALL SELECT store_id, 'year_month', 100 * year(sales_date) + month(sales_date), active, revenue FROM days
    UNION ALL SELECT store_id, 'weekday', unnest(range(7)), NULL, NULL FROM (SELECT DISTINCT store_id FROM days)
),
exposure AS (
    SELECT store_id, dimension, bucket::INT AS bucket, count(revenue) AS n_days,
           coalesce(100 * count(*) FILTER (active > 0) / nullif(count(revenue), 0), 0) AS promo_day_pct,
           coalesce(avg(active), 0) AS mean_active, coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM buckets GROUP BY store_id, dimension, bucket
)
SELECT *, row_number() OVER (PARTITION BY store_id, dimension ORDER BY promo_day_pct DESC, bucket) = 1 AS is_peak
FROM exposure
