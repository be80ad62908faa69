WITH orders AS (SELECT DISTINCT * FROM shop_orders),
geography AS (SELECT DISTINCT * FROM shop_geography)
SELECT region_name, count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS revenue,
       row_number() OVER (ORDER BY revenue DESC, region_name)::INT AS revenue_rank
FROM shop_order_lines JOIN orders USING (order_id) JOIN geography USING (zip)
WHERE region_name IS NOT NULL GROUP BY region_name
