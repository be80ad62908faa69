WITH filled AS (
    SELECT 'shop_orders' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME SELECT 'shop_order_lines' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
              FROM shop_order_lines
    UNION ALL BY NAME SELECT 'shop_customers' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_customers
    UNION ALL BY NAME SELECT 'shop_products' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_products
    UNION ALL BY NAME SELECT 'shop_geography' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_geography
    UNION ALL BY NAME SELECT 'shop_promotions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_promotions
    UNION ALL BY NAME SELECT 'shop_shipments' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_shipments
    UNION ALL BY NAME SELECT 'shop_returns' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_returns
    UNION ALL BY NAME SELECT 'shop_reviews' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_reviews
    UNION ALL BY NAME SELECT 'shop_inventory' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM shop_inventory
    UNION ALL BY NAME SELECT 'shop_daily_ledger' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
              FROM shop_daily_ledger
    UNION ALL BY NAME SELECT 'shop_web_traffic' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
              FROM shop_web_traffic
),
per_column AS (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME subject VALUE n_filled)
SELECT 'nulls' AS check_name, table_name, subject, n_rows - n_filled AS n,
       (20000 * n + n_rows) // (2 * n_rows) / 100 AS pct
FROM per_column WHERE n_filled < n_rows
UNION ALL SELECT 'rows', table_name, '*', n_rows, NULL FROM filled
UNION ALL SELECT 'orphans', 'shop_orders', 'customer_id', count(*), NULL
          FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL SELECT 'orphans', 'shop_orders', 'zip', count(*), NULL
          FROM shop_orders ANTI JOIN shop_geography USING (zip)
UNION ALL SELECT 'orphans', 'shop_order_lines', 'order_id', count(*), NULL
          FROM shop_order_lines ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'orphans', 'shop_shipments', 'order_id', count(*), NULL
          FROM shop_shipments ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'orphans', 'shop_returns', 'order_id', count(*), NULL
          FROM shop_returns ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'orphans', 'shop_reviews', 'order_id', count(*), NULL
          FROM shop_reviews ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'orphans', 'shop_order_lines', 'product_id', count(*), NULL
          FROM shop_order_lines ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT 'orphans', 'shop_returns', 'product_id', count(*), NULL
          FROM shop_returns ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT 'orphans', 'shop_inventory', 'product_id', count(*), NULL
          FROM shop_inventory ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT 'duplicate_keys', 'shop_products', '*', count(*) - count(DISTINCT product_id), NULL
          FROM shop_products
UNION ALL SELECT 'duplicate_keys', 'shop_customers', '*', count(*) - count(DISTINCT customer_id), NULL
          FROM shop_customers
UNION ALL SELECT 'duplicate_keys', 'shop_geography', '*', count(*) - count(DISTINCT zip), NULL
          FROM shop_geography
UNION ALL SELECT 'duplicate_keys', 'shop_orders', '*', count(*) - count(DISTINCT order_id), NULL
          FROM shop_orders
UNION ALL SELECT 'duplicate_keys', 'shop_daily_ledger', '*', count(*) - count(DISTINCT (store_id, sales_date)), NULL
          FROM shop_daily_ledger
UNION ALL SELECT 'rule', 'shop_products', 'cogs>=price', count(*), NULL FROM shop_products WHERE cogs>=price
UNION ALL SELECT 'rule', 'shop_daily_ledger', 'revenue<=0', count(*), NULL FROM shop_daily_ledger WHERE revenue<=0
UNION ALL SELECT 'rule', 'shop_daily_ledger', 'cogs<=0', count(*), NULL FROM shop_daily_ledger WHERE cogs<=0
UNION ALL SELECT 'missing_days', 'shop_daily_ledger', '*', coalesce(sum(absent), 0)::BIGINT, NULL FROM (
    SELECT max(sales_date) - min(sales_date) + 1 - count(DISTINCT sales_date) AS absent
    FROM shop_daily_ledger GROUP BY store_id
)
