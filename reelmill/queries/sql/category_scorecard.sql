WITH sizes AS (
    SELECT category, count(*) AS videos, avg(view_count) AS avg_views,
           avg(engagement_rate) AS avg_engagement_rate
    FROM videos_cleaned
    GROUP BY ALL
), leaders AS (
    SELECT DISTINCT ON (category) category, channel_name AS top_channel_name
    FROM videos_cleaned
    GROUP BY category, channel_id, channel_name
    ORDER BY sum(view_count) DESC, channel_id, channel_name
), hours AS (
    SELECT DISTINCT ON (category) category, upload_hour AS best_upload_hour
    FROM videos_cleaned
    GROUP BY category, upload_hour
    ORDER BY sum(view_count) / count(*) DESC, upload_hour
)
SELECT category, coalesce(videos, 0) AS total_videos, avg_views, avg_engagement_rate,
       top_channel_name, best_upload_hour
FROM (SELECT category FROM sizes) present
LEFT JOIN sizes USING (category)
LEFT JOIN leaders USING (category)
LEFT JOIN hours USING (category)
