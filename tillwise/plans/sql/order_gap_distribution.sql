WITH orders AS (SELECT DISTINCT * FROM shop_orders),
gaps AS (
    SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM orders WHERE customer_id IS NOT NULL QUALIFY gap IS NOT NULL
),
spanned AS (
    SELECT least(gap, 365) AS shown, min(shown) OVER () AS lo, max(shown) OVER () AS hi,
           quantile_cont(gap, [0.5, 0.75, 0.9]) OVER () AS q
    FROM gaps
),
binned AS (
    SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(50 * (shown - lo) // (hi - lo), 49) END::INT AS bin_no FROM spanned
)
SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, count(*) AS n_gaps, q[1] AS p50, q[2] AS p75, q[3] AS p90
FROM binned GROUP BY ALL
