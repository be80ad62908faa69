WITH present AS (SELECT DISTINCT store_id, sales_date FROM shop_daily_ledger),
spans AS (
    SELECT store_id, min(sales_date) AS first_date, max(sales_date) AS last_date, count(*) AS n_days FROM present
    GROUP BY ALL
),
calendar AS (SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS sales_date FROM spans),
missing AS (
    SELECT *, sales_date - row_number() OVER (PARTITION BY store_id ORDER BY sales_date)::INT AS run
    FROM calendar ANTI JOIN present USING (store_id, sales_date)
)
SELECT store_id, sales_date AS missing_date, count(*) OVER (PARTITION BY store_id, run)::INT AS gap_days,
       first_date, last_date, n_days
FROM missing
