WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
scored AS (
    SELECT today.store_id, year(today.sales_date)::INT AS sales_year, today.revenue::DOUBLE AS actual,
           (today.revenue - earlier.revenue)::DOUBLE AS miss
    FROM series today JOIN series earlier ON earlier.store_id = today.store_id
        AND earlier.sales_date = today.sales_date - 365
)
SELECT store_id, sales_year, count(*) AS n_days, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM scored GROUP BY ALL
