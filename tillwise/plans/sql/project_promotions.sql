WITH campaigns AS (
    SELECT promo_id, false AS is_projected, start_date, end_date, discount_value, stackable_flag FROM shop_promotions
    UNION ALL
    SELECT promo_id, true, (start_date + INTERVAL 2 YEAR)::DATE, (end_date + INTERVAL 2 YEAR)::DATE, discount_value,
           stackable_flag
    FROM shop_promotions WHERE year(start_date) IN (2021, 2022)
),
covered AS (
    SELECT * FROM campaigns
    JOIN (SELECT DATE '2023-01-01' + range::INT AS horizon_day FROM range(548)) ON horizon_day BETWEEN start_date
        AND end_date
)
SELECT *, (SELECT count(DISTINCT horizon_day) / 548 FROM covered WHERE discount_value IS NOT NULL) AS coverage
FROM (SELECT * EXCLUDE (horizon_day), count(*)::INT AS n_horizon_days FROM covered GROUP BY ALL)
