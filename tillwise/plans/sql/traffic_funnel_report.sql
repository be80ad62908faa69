WITH ledger AS (SELECT DISTINCT * FROM shop_daily_ledger),
stages AS (
    SELECT coalesce(sum(sessions), 0)::BIGINT AS sessions, coalesce(sum(unique_visitors), 0)::BIGINT AS visitors,
           (SELECT count(DISTINCT order_id) FROM shop_orders) AS n_orders,
           (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM ledger) AS revenue
    FROM shop_web_traffic
)
SELECT *, visitors / nullif(sessions, 0) AS visitor_rate, n_orders / nullif(visitors, 0) AS order_rate,
       n_orders / nullif(sessions, 0) AS session_order_rate, 1 - visitor_rate AS visitor_drop,
       1 - order_rate AS order_drop,
       revenue / nullif(n_orders, 0) AS revenue_per_order, 0.2 * revenue AS conversion_gain
FROM stages
