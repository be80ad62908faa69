WITH products AS (SELECT DISTINCT * FROM shop_products),
costs AS (
    SELECT category, size_label, return_reason, category || ' / ' || size_label || ' / ' || return_reason AS label,
           count(*) AS n_returns, coalesce(sum(refund_amount), 0)::DOUBLE AS total_refund,
           total_refund / (SELECT nullif(sum(refund_amount), 0)::DOUBLE FROM shop_returns) AS refund_share
    FROM shop_returns JOIN products USING (product_id)
    WHERE category IS NOT NULL AND return_reason IS NOT NULL AND size_label IN ('S', 'M', 'L', 'XL')
    GROUP BY category, size_label, return_reason
)
SELECT row_number() OVER costliest::INT AS refund_rank, *, sum(refund_share) OVER costliest AS cumulative_share,
       0.3 * total_refund AS saving
FROM costs WINDOW costliest AS (ORDER BY total_refund DESC, label) QUALIFY refund_rank <= 10
