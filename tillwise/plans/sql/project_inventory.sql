WITH stock AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, avg(fill_rate) AS avg_fill_rate,
           avg(stockout_flag) AS avg_stockout_flag, avg(overstock_flag) AS avg_overstock_flag,
           coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold
    FROM shop_inventory GROUP BY month_start
),
absent AS (
    SELECT (DATE '2023-01-01' + to_months(range::INT))::DATE AS month_start FROM range(19) EXCEPT SELECT month_start
    FROM stock
)
SELECT month_start, false AS is_projected, * EXCLUDE (month_start) FROM stock
UNION ALL
SELECT absent.month_start, true, stock.* EXCLUDE (month_start)
FROM absent JOIN stock ON stock.month_start = make_date(2022, month(absent.month_start), 1)
