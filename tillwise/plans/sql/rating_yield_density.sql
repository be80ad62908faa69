WITH rated AS (
    SELECT product_id, avg(rating) AS stars FROM shop_reviews WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING count(rating) >= 5
),
yields AS (
    SELECT product_id, stars, coalesce(sum(quantity * unit_price), 0) AS revenue, count(DISTINCT order_id) AS n_orders,
           revenue::DOUBLE / n_orders AS order_yield
    FROM rated JOIN shop_order_lines USING (product_id) GROUP BY product_id, stars
),
spanned AS (
    SELECT *, min(stars) OVER () AS x0, max(stars) OVER () - x0 AS width,
           min(order_yield) OVER () AS y0, max(order_yield) OVER () - y0 AS height
    FROM yields
),
placed AS (
    SELECT *, CASE WHEN width = 0 THEN 0 ELSE least(floor(10 * (stars - x0) / width), 9) END::INT AS x,
           CASE WHEN height = 0 THEN 0 ELSE least(floor(20 * (order_yield - y0) / height), 19) END::INT AS y
    FROM spanned
)
SELECT x AS mean_rating_bin, x0 + x * width / 10 AS mean_rating_from, x0 + (x + 1) * width / 10 AS mean_rating_to,
       y AS order_yield_bin, y0 + y * height / 20 AS order_yield_from, y0 + (y + 1) * height / 20 AS order_yield_to,
       count(*) AS n
FROM placed GROUP BY ALL
