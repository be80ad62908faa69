SELECT sales_date, count(discount_value)::INT AS n_active_promos,
       (coalesce(sum(stackable_flag), 0) > 0)::INT AS has_stackable_promo,
       coalesce(avg(discount_value), 0) AS promo_discount_avg
FROM (SELECT DISTINCT sales_date FROM shop_daily_ledger)
LEFT JOIN shop_promotions ON sales_date BETWEEN start_date AND end_date
GROUP BY sales_date
