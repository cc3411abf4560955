SELECT duration_category, count(*) AS video_count, avg(view_count) AS avg_views,
       avg(engagement_rate) AS avg_engagement_rate
FROM videos_cleaned
GROUP BY ALL
