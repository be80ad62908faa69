WITH series AS (SELECT DISTINCT * FROM shop_daily_ledger WHERE revenue IS NOT NULL),
visits AS (
    SELECT store_id, traffic_date AS sales_date, coalesce(sum(sessions), 0) AS sessions,
           coalesce(sum(unique_visitors), 0) AS unique_visitors, coalesce(sum(page_views), 0) AS page_views
    FROM shop_web_traffic GROUP BY ALL
),
shared AS (SELECT * FROM series JOIN visits USING (store_id, sales_date)),
pairs AS (
    SELECT store_id, revenue::DOUBLE AS y, lag(sessions) OVER (PARTITION BY store_id ORDER BY sales_date) AS x
    FROM shared QUALIFY x IS NOT NULL
),
fit AS (
    SELECT store_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) < max(y) THEN corr(y, x) END AS r,
           coalesce(sqrt(abs(1 - r * r) * var_pop(y) / var_pop(x) / (n - 2)), 0) AS std_error
    FROM pairs GROUP BY store_id HAVING count(*) >= 3 AND min(x) < max(x)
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
SELECT store_id, n AS n_pairs, slope, intercept, std_error, r, p_value FROM tested
