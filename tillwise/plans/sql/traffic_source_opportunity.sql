WITH sources AS (
    SELECT store_id, traffic_source, coalesce(sum(sessions), 0)::BIGINT AS sessions,
           coalesce(sum(unique_visitors), 0)::BIGINT AS unique_visitors, avg(bounce_rate) AS mean_bounce_rate,
           avg(avg_session_duration_sec) AS mean_duration, avg(page_views) AS mean_page_views
    FROM shop_web_traffic WHERE traffic_source IS NOT NULL GROUP BY store_id, traffic_source
),
scored AS (
    SELECT store_id, traffic_source, sessions, unique_visitors,
           sessions / nullif(sum(sessions) OVER store, 0) AS session_share,
           unique_visitors / nullif(sessions, 0) AS visitor_rate, mean_bounce_rate, mean_duration, mean_page_views,
           0.4 * mean_duration / nullif(max(mean_duration) OVER store, 0)
           + 0.4 * (1 - mean_bounce_rate / nullif(max(mean_bounce_rate) OVER store, 0))
           + 0.2 * mean_page_views / nullif(max(mean_page_views) OVER store, 0) AS quality_score
    FROM sources WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id,
       first(traffic_source ORDER BY visitor_rate DESC, traffic_source) FILTER (visitor_rate IS NOT NULL)
           AS best_source,
       first(traffic_source ORDER BY visitor_rate, traffic_source) FILTER (visitor_rate IS NOT NULL) AS worst_source,
       first(0.15::DOUBLE * sessions ORDER BY visitor_rate DESC, traffic_source) FILTER (visitor_rate IS NOT NULL)
           AS extra_sessions,
       max(quality_score) - min(quality_score) AS quality_gap
FROM scored GROUP BY store_id
