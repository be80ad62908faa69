WITH orders AS (SELECT DISTINCT * FROM shop_orders),
observations AS (
    SELECT rating, review_date - order_date AS waited, review_date - delivery_date AS since_delivery
    FROM shop_reviews JOIN orders USING (order_id)
    LEFT JOIN (SELECT order_id, delivery_date FROM shop_shipments WHERE delivery_date IS NOT NULL) USING (order_id)
    WHERE rating IS NOT NULL AND waited BETWEEN 0 AND 365
),
timing AS (
    SELECT quantile_cont(waited, 0.25) AS p25, quantile_cont(waited, 0.5) AS p50, quantile_cont(waited, 0.75) AS p75,
           avg((waited <= 7)::INT) AS share_within_7
    FROM observations
),
fit AS (
    SELECT count(*) AS n, n >= 3 AND min(waited) < max(waited) AND min(rating) < max(rating) AS defined,
           CASE WHEN defined THEN corr(rating, waited) END AS r,
           CASE WHEN defined THEN regr_slope(rating, waited) END AS slope,
           CASE WHEN defined THEN regr_intercept(rating, waited) END AS intercept
    FROM observations
),
-- Two-sided probability of r: Simpson's rule over its null density, with r = sin(angle).
tested AS (
    SELECT *, asin(least(abs(r), 1)) AS angle, least(pi() / 2 - angle, 12 / sqrt(greatest(n - 2, 1))) / 4000 AS step,
           2 * exp(lgamma(greatest(n - 1, 1) / 2) - lgamma(greatest(n - 2, 1) / 2)) / sqrt(pi()) * step / 3 * list_sum([
               (CASE WHEN i IN (0, 4000) THEN 1 ELSE 2 + 2 * (i % 2) END) * pow(abs(cos(angle + i * step)), n - 3)
               FOR i IN range(4001)
           ]) AS tail,
           CASE WHEN r IS NULL THEN NULL WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value
    FROM fit
),
binned AS (
    SELECT *, list_min([edge FOR edge IN [3, 7, 14, 30, 90, 365] IF waited <= edge]) AS max_days FROM observations
)
SELECT max_days, count(*) AS n_observations, avg(rating) AS mean_rating, avg(since_delivery) AS mean_days_from_delivery,
       timing.*, r, p_value
FROM binned, timing, tested GROUP BY ALL
