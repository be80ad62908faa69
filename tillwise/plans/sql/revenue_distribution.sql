WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
-- Ten-thousandths are whole numbers, which keeps the fences exact.
days AS (
    SELECT store_id, year(sales_date)::INT AS sales_year, sales_date, (revenue * 10000)::DOUBLE AS amount FROM series
),
boxes AS (
    SELECT store_id, sales_year, quantile_cont(amount, 0.25) AS low, median(amount) AS middle,
           quantile_cont(amount, 0.75) AS high
    FROM days GROUP BY ALL
),
fenced AS (
    SELECT *, amount BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM days JOIN boxes USING (store_id, sales_year)
)
SELECT store_id, sales_year, min(sales_date) AS first_date, max(sales_date) AS last_date, count(*) AS n_days,
       avg(amount) / 10000 AS mean_revenue, stddev_samp(amount) / 10000 AS std_revenue,
       min(amount) / 10000 AS min_revenue,
       min(low) / 10000 AS q1, min(middle) / 10000 AS q2, min(high) / 10000 AS q3, max(amount) / 10000 AS max_revenue,
       min(amount) FILTER (inside) / 10000 AS whisker_low, max(amount) FILTER (inside) / 10000 AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY store_id, sales_year
