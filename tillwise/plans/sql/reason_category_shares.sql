WITH products AS (SELECT DISTINCT * FROM shop_products),
used AS (
    SELECT return_reason, category FROM shop_returns JOIN products USING (product_id)
    WHERE return_reason IS NOT NULL AND category IS NOT NULL AND size_label IN ('S', 'M', 'L', 'XL')
),
grid AS (
    SELECT return_reason, unnest((SELECT list(DISTINCT category) FROM used)) AS category
    FROM (SELECT DISTINCT return_reason FROM used)
),
cells AS (
    SELECT return_reason, category, count(used.category) AS n_returns,
           100 * n_returns / sum(n_returns) OVER (PARTITION BY return_reason) AS share_pct
    FROM grid LEFT JOIN used USING (return_reason, category) GROUP BY return_reason, category
)
SELECT *, row_number() OVER (ORDER BY share_pct DESC, return_reason, category) = 1 AS is_most_concentrated FROM cells
