WITH ledger AS (SELECT DISTINCT * FROM shop_daily_ledger),
years AS (
    SELECT store_id, year(sales_date)::INT AS sales_year, coalesce(sum(revenue), 0) AS earned,
           coalesce(sum(cogs), 0) AS spent
    FROM ledger GROUP BY ALL
)
SELECT store_id, sales_year, earned::DOUBLE AS revenue, spent::DOUBLE AS cogs, (earned - spent)::DOUBLE AS gross_profit,
       gross_profit / nullif(revenue, 0) AS margin,
       revenue / nullif(lag(revenue) OVER (PARTITION BY store_id ORDER BY sales_year), 0) - 1 AS growth
FROM years
