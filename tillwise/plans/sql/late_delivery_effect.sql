WITH pairs AS (
    SELECT rating, delivery_date - ship_date AS transit
    FROM shop_reviews JOIN shop_shipments USING (order_id)
    WHERE rating IS NOT NULL AND transit BETWEEN 0 AND 60
),
marked AS (SELECT *, (SELECT round(quantile_cont(transit, 0.9), 6) FROM pairs) AS p90_days FROM pairs),
sides AS (
    SELECT transit >= p90_days AS is_late, p90_days, count(*) AS n_pairs, avg(rating) AS mean_rating,
           quantile_cont(rating, 0.5) AS median_rating, count(*) / (SELECT count(*) FROM pairs) AS pair_share
    FROM marked GROUP BY is_late, p90_days
)
SELECT *, max(mean_rating) FILTER (NOT is_late) OVER () - max(mean_rating) FILTER (is_late) OVER () AS rating_drop,
       rating_drop * max(pair_share) FILTER (is_late) OVER () AS overall_gain
FROM sides
