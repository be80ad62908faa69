WITH products AS (SELECT DISTINCT * FROM shop_products),
rated AS (
    SELECT product_id, avg(rating) AS stars FROM shop_reviews WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING count(rating) >= 5
),
yields AS (
    SELECT product_id, stars, coalesce(sum(quantity * unit_price), 0) AS revenue, count(DISTINCT order_id) AS n_orders,
           revenue::DOUBLE / n_orders AS order_yield
    FROM rated JOIN shop_order_lines USING (product_id) GROUP BY product_id, stars
),
poor AS (
    SELECT *,
           (SELECT coalesce(avg(order_yield) FILTER (stars > 3 AND stars <= 4), median(order_yield)) FROM yields)
               AS benchmark
    FROM yields LEFT JOIN products USING (product_id) WHERE stars < 3
)
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, category NULLS LAST)::INT AS revenue_rank, category, benchmark,
       count(*) AS n_poor, sum(revenue)::DOUBLE AS poor_revenue,
       sum(greatest(benchmark - order_yield, 0) * n_orders) AS uplift, uplift / 10 AS annual_uplift
FROM poor GROUP BY category, benchmark
