SELECT store_id, date_trunc('month', traffic_date)::DATE AS month_start, coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(unique_visitors), 0)::BIGINT AS unique_visitors, coalesce(sum(page_views), 0)::BIGINT AS page_views,
       avg(bounce_rate) AS mean_bounce_rate, avg(avg_session_duration_sec) AS mean_duration
FROM shop_web_traffic GROUP BY store_id, month_start
