WITH rated AS (
    SELECT product_id, avg(rating) AS stars FROM shop_reviews WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING count(rating) >= 5
),
used AS (
    SELECT stars, (SELECT count(*) FROM shop_returns WHERE product_id = rated.product_id) / count(*) AS rate
    FROM rated JOIN shop_order_lines USING (product_id) GROUP BY rated.product_id, stars HAVING count(*) >= 10
),
fit AS (
    SELECT count(*) AS n, n >= 3 AND min(stars) < max(stars) AND min(rate) < max(rate) AS defined,
           CASE WHEN defined THEN corr(rate, stars) END AS r,
           CASE WHEN defined THEN regr_slope(rate, stars) END AS slope,
           CASE WHEN defined THEN regr_intercept(rate, stars) END AS intercept
    FROM used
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
)
SELECT CASE WHEN stars <= 2 THEN 1 WHEN stars <= 3 THEN 2 WHEN stars <= 4 THEN 3 ELSE 4 END AS bin_no,
       count(*) AS n_products, avg(rate) AS mean_return_rate,
       max(avg(rate)) OVER () - min(avg(rate)) OVER () AS rate_gap,
       r, slope, intercept, p_value
FROM used, tested WHERE stars > 0 AND stars <= 5.01 GROUP BY bin_no, r, slope, intercept, p_value
