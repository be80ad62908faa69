WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
numbered AS (
    SELECT store_id, sales_date, row_number() OVER (PARTITION BY store_id ORDER BY sales_date) - 730 AS place,
           count(*) OVER (PARTITION BY store_id) - 730 AS n, n // 6 AS block
    FROM series
)
SELECT store_id, sales_date,
       CASE WHEN place > n - 5 * block THEN (place - (n - 5 * block) - 1) // block + 1 ELSE 0 END::INT AS fold,
       place > n - greatest(60, n // 10) AS is_tail, exp((year(sales_date) - 2012) / 10) AS weight
FROM numbered WHERE place > 0
