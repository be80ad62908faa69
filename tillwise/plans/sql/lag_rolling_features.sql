WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
described AS (
    SELECT store_id, sales_date, revenue::DOUBLE AS revenue,
           lag(revenue::DOUBLE, 7) OVER in_order AS lag_7,
           lag(revenue::DOUBLE, 14) OVER in_order AS lag_14,
           lag(revenue::DOUBLE, 30) OVER in_order AS lag_30,
           lag(revenue::DOUBLE, 90) OVER in_order AS lag_90,
           lag(revenue::DOUBLE, 180) OVER in_order AS lag_180,
           lag(revenue::DOUBLE, 365) OVER in_order AS lag_365,
           lag(revenue::DOUBLE, 730) OVER in_order AS lag_730,
           CASE WHEN count(*) OVER last_7 = 7 THEN avg(revenue) OVER last_7 END AS roll_mean_7,
           CASE WHEN count(*) OVER last_7 = 7 THEN stddev_samp(revenue) OVER last_7 END AS roll_std_7,
           CASE WHEN count(*) OVER last_7 = 7 THEN max(revenue::DOUBLE) OVER last_7 END AS roll_max_7,
           CASE WHEN count(*) OVER last_14 = 14 THEN avg(revenue) OVER last_14 END AS roll_mean_14,
           CASE WHEN count(*) OVER last_14 = 14 THEN stddev_samp(revenue) OVER last_14 END AS roll_std_14,
           CASE WHEN count(*) OVER last_14 = 14 THEN max(revenue::DOUBLE) OVER last_14 END AS roll_max_14,
           CASE WHEN count(*) OVER last_30 = 30 THEN avg(revenue) OVER last_30 END AS roll_mean_30,
           CASE WHEN count(*) OVER last_30 = 30 THEN stddev_samp(revenue) OVER last_30 END AS roll_std_30,
           CASE WHEN count(*) OVER last_30 = 30 THEN max(revenue::DOUBLE) OVER last_30 END AS roll_max_30,
           CASE WHEN count(*) OVER last_90 = 90 THEN avg(revenue) OVER last_90 END AS roll_mean_90,
           CASE WHEN count(*) OVER last_90 = 90 THEN stddev_samp(revenue) OVER last_90 END AS roll_std_90,
           CASE WHEN count(*) OVER last_90 = 90 THEN max(revenue::DOUBLE) OVER last_90 END AS roll_max_90,
           CASE WHEN count(*) OVER last_180 = 180 THEN avg(revenue) OVER last_180 END AS roll_mean_180,
           CASE WHEN count(*) OVER last_180 = 180 THEN stddev_samp(revenue) OVER last_180 END AS roll_std_180,
           CASE WHEN count(*) OVER last_180 = 180 THEN max(revenue::DOUBLE) OVER last_180 END AS roll_max_180
    FROM series
    WINDOW in_order AS (PARTITION BY store_id ORDER BY sales_date),
           last_7 AS (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           last_14 AS (in_order ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           last_30 AS (in_order ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
           last_90 AS (in_order ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING),
           last_180 AS (in_order ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       ln(1 + (lag_7 + abs(lag_7)) / 2) AS log_lag_7,
       ln(1 + (lag_30 + abs(lag_30)) / 2) AS log_lag_30,
       ln(1 + (lag_365 + abs(lag_365)) / 2) AS log_lag_365,
       ln(1 + (roll_mean_7 + abs(roll_mean_7)) / 2) AS log_roll_mean_7,
       ln(1 + (roll_mean_30 + abs(roll_mean_30)) / 2) AS log_roll_mean_30
FROM described
