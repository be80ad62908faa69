WITH sized AS (SELECT DISTINCT product_id, size_label FROM shop_products WHERE size_label IN ('S', 'M', 'L', 'XL')),
sold AS (SELECT size_label AS size, count(*) AS n FROM shop_order_lines JOIN sized USING (product_id) GROUP BY ALL),
rates AS (
    SELECT return_reason,
           100 * count(*) FILTER (size_label = 'S') / (SELECT n FROM sold WHERE size = 'S') AS pct_s,
           100 * count(*) FILTER (size_label = 'M') / (SELECT n FROM sold WHERE size = 'M') AS pct_m,
           100 * count(*) FILTER (size_label = 'L') / (SELECT n FROM sold WHERE size = 'L') AS pct_l,
           100 * count(*) FILTER (size_label = 'XL') / (SELECT n FROM sold WHERE size = 'XL') AS pct_xl
    FROM shop_returns JOIN sized USING (product_id) WHERE return_reason IS NOT NULL GROUP BY return_reason
)
SELECT *, CASE greatest(pct_s, pct_m, pct_l, pct_xl)
              WHEN pct_s THEN 'S' WHEN pct_m THEN 'M' WHEN pct_l THEN 'L' WHEN pct_xl THEN 'XL'
          END AS worst_size
FROM rates
