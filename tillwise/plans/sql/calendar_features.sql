WITH days AS (
    SELECT DISTINCT store_id, sales_date, 2 * pi() * dayofyear(sales_date) / 365.25 AS doy,
           2 * pi() * month(sales_date) / 12 AS moy
    FROM shop_daily_ledger
)
SELECT store_id, sales_date, (isodow(sales_date) - 1)::INT AS day_of_week, day(sales_date)::INT AS day_of_month,
       dayofyear(sales_date)::INT AS day_of_year, week(sales_date)::INT AS week_of_year,
       month(sales_date)::INT AS month_no,
       quarter(sales_date)::INT AS quarter_no, year(sales_date)::INT AS year_no, (day_of_week >= 5)::INT AS is_weekend,
       (day(sales_date + 1) = 1)::INT AS is_month_end, round(sin(doy), 14) + 0 AS sin_doy,
       round(cos(doy), 14) + 0 AS cos_doy,
       round(sin(moy), 14) + 0 AS sin_month, round(cos(moy), 14) + 0 AS cos_month,
       (month_no >= 11)::INT AS is_sale_season,
       (month_no BETWEEN 3 AND 6)::INT AS is_spring_peak, (day_of_month BETWEEN 13 AND 17)::INT AS is_mid_month,
       (day_of_month <= 5)::INT AS is_month_start, (month_no <= 2)::INT AS is_tet
FROM days
