WITH reasons AS (
    SELECT return_reason, count(*) AS n_returns, coalesce(sum(refund_amount), 0)::DOUBLE AS total_refund,
           avg(refund_amount) AS mean_refund,
           total_refund / (SELECT nullif(sum(refund_amount), 0)::DOUBLE FROM shop_returns) AS refund_share
    FROM shop_returns WHERE return_reason IS NOT NULL GROUP BY return_reason
)
SELECT *, row_number() OVER (ORDER BY total_refund DESC, return_reason)::INT AS refund_rank,
       CASE return_reason
           WHEN 'wrong_size' THEN 500e6 WHEN 'not_as_described' THEN 400e6 WHEN 'defective' THEN 300e6
           WHEN 'damaged' THEN 300e6 WHEN 'wrong_item' THEN 250e6 WHEN 'changed_mind' THEN 200e6 ELSE 350e6
       END AS intervention_cost,
       0.25 * total_refund AS saving, saving / intervention_cost AS roi,
       12 * intervention_cost / nullif(saving, 0) AS payback_months,
       n_returns >= quantile_cont(n_returns, 0.5) OVER () AS high_count,
       mean_refund >= median(mean_refund) OVER () AS high_refund
FROM reasons
