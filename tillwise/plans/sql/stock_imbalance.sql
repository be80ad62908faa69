SELECT category, count(*) AS n_snapshots, avg(stockout_flag) AS stockout_rate, avg(overstock_flag) AS overstock_rate,
       count(*) FILTER (sell_through_rate < 0.3) AS n_slow,
       coalesce(sum(stock_on_hand) FILTER (overstock_flag = 1), 0)::BIGINT AS overstock_units,
       overstock_units / 4 AS clearance_units
FROM shop_inventory WHERE category IS NOT NULL GROUP BY category
