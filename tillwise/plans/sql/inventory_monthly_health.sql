SELECT coalesce(snapshot, 'all') AS month_label, count(*) AS n_snapshots, avg(fill_rate) AS mean_fill_rate,
       avg(stockout_flag) AS stockout_rate, avg(overstock_flag) AS overstock_rate,
       avg(stockout_days) AS mean_stockout_days,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold,
       coalesce(round(mean_fill_rate, 9) < 0.95, false) AS below_target
FROM (SELECT *, strftime(snapshot_date, '%Y-%m') AS snapshot FROM shop_inventory) GROUP BY ROLLUP (snapshot)
