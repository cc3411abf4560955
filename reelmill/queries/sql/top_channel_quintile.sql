SELECT *, row_number() OVER (peers ORDER BY avg_engagement_rate DESC, channel_id, channel_name) AS rn
FROM (
    SELECT category, channel_id, channel_name, avg(view_count) AS avg_views,
           sum(units) / (count(*) * 10000) AS avg_engagement_rate, count(*) AS video_count,
           sum(view_count)::BIGINT AS total_views
    FROM {{fact_with_units}}
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY category)
QUALIFY rn <= (count(*) OVER peers + 4) // 5
