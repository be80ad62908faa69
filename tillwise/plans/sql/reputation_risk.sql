WITH products AS (SELECT DISTINCT * FROM shop_products),
months AS (
    SELECT category, date_trunc('month', review_date)::DATE AS month_start, count(rating) AS n_rated,
           avg(rating) AS mean_rating, 100 * count(*) FILTER (rating <= 2) / count(*) AS pct_negative,
           100 * count(*) FILTER (rating >= 4) / count(*) AS pct_positive
    FROM shop_reviews JOIN products USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
),
smoothed AS (
    SELECT *, avg(mean_rating) OVER recent AS rolling_rating, avg(pct_negative) OVER recent AS risk,
           row_number() OVER recent AS place
    FROM months WINDOW recent AS (PARTITION BY category ORDER BY month_start ROWS 5 PRECEDING)
)
SELECT * EXCLUDE (place), round(risk, 9) > 15 AS alert,
       row_number() OVER (PARTITION BY category ORDER BY round(risk, 9) DESC, month_start) <= 5 AS is_top_5,
       CASE WHEN count(mean_rating) OVER whole > 1 THEN 12 * regr_slope(mean_rating, place) OVER whole END
           AS rating_trend,
       CASE WHEN count(*) OVER whole > 1 THEN 12 * regr_slope(pct_negative, place) OVER whole END AS negative_trend
FROM smoothed WINDOW whole AS (PARTITION BY category)
