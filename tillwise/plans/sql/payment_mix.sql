WITH orders AS (SELECT DISTINCT * FROM shop_orders),
labelled AS (
    SELECT 'cancelled_method' AS dimension, payment_method AS label, payment_value FROM orders
    WHERE order_status = 'cancelled'
    UNION ALL SELECT 'installments', installments::VARCHAR, payment_value FROM orders
)
SELECT dimension, label, count(*) AS n_orders, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS order_share,
       avg(payment_value) AS mean_payment
FROM labelled WHERE label IS NOT NULL GROUP BY dimension, label
