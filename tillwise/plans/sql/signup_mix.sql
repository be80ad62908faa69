WITH customers AS (SELECT DISTINCT * FROM shop_customers),
labelled AS (
    SELECT 'signup_year' AS dimension, strftime(signup_date, '%Y') AS label FROM customers WHERE signup_date IS NOT NULL
    UNION ALL SELECT 'acquisition_channel', coalesce(acquisition_channel, 'Unknown') FROM customers
    UNION ALL SELECT 'gender', coalesce(gender, 'Unknown') FROM customers
)
SELECT dimension, label, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS customer_share
FROM labelled GROUP BY dimension, label
