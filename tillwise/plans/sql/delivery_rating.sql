WITH pairs AS (
    SELECT rating, delivery_date - ship_date AS transit
    FROM shop_reviews JOIN shop_shipments USING (order_id)
    WHERE rating IS NOT NULL AND transit BETWEEN 0 AND 60
),
fit AS (
    SELECT count(*) AS n, n >= 3 AND min(transit) < max(transit) AND min(rating) < max(rating) AS defined,
           CASE WHEN defined THEN corr(rating, transit) END AS r,
           CASE WHEN defined THEN regr_slope(rating, transit) END AS slope,
           CASE WHEN defined THEN regr_intercept(rating, transit) END AS intercept
    FROM pairs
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
binned AS (SELECT *, list_min([edge FOR edge IN [1, 3, 5, 7, 10, 15, 60] IF transit <= edge]) AS max_days FROM pairs)
SELECT max_days, count(*) AS n_pairs, avg(rating) AS mean_rating, r, slope, intercept, p_value
FROM binned, tested GROUP BY ALL
