WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
histories AS (
    SELECT store_id, sales_date, revenue::DOUBLE AS revenue,
           avg(revenue) OVER (PARTITION BY store_id, month(sales_date)) AS month_mean,
           -- Older values have faded from both smoothed means beyond double precision.
           list(revenue::DOUBLE) OVER (
               PARTITION BY store_id ORDER BY sales_date ROWS BETWEEN 600 PRECEDING AND 1 PRECEDING
           ) AS past
    FROM series
)
SELECT store_id, sales_date, revenue,
       list_reduce(past, lambda state, x: 2 / 8 * x + 6 / 8 * state) AS ewm_7,
       list_reduce(past, lambda state, x: 2 / 31 * x + 29 / 31 * state) AS ewm_30,
       CASE WHEN len(past) >= 371 THEN list_avg(past[-7:]) / nullif(list_avg(past[-371:-365]) + 1e-6, 0) END AS yoy_7,
       CASE WHEN len(past) >= 394 THEN list_avg(past[-30:]) / nullif(list_avg(past[-394:-365]) + 1e-6, 0) END AS yoy_30,
       month_mean, greatest(sales_date - DATE '2020-01-01', 0)::INT AS days_since_2020
FROM histories
