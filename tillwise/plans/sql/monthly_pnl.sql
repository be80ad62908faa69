WITH ledger AS (SELECT DISTINCT * FROM shop_daily_ledger),
months AS (
    SELECT store_id, date_trunc('month', sales_date)::DATE AS month_start,
           coalesce(sum(revenue), 0) AS earned, coalesce(sum(cogs), 0) AS spent
    FROM ledger GROUP BY ALL
)
SELECT store_id, month_start, earned::DOUBLE AS revenue, spent::DOUBLE AS cogs,
       (earned - spent)::DOUBLE AS gross_profit,
       gross_profit / nullif(revenue, 0) AS margin, avg(margin) OVER (PARTITION BY store_id) AS mean_margin
FROM months
