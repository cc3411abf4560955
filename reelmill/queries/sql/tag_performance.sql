SELECT tag, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
       avg(view_count) AS avg_views, avg(engagement_rate) AS avg_engagement_rate
FROM {{video_tags}}
GROUP BY ALL
HAVING video_count >= 5
