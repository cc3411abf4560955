SELECT channel_id, channel_name, subscriber_count, avg(view_count) AS avg_video_views
FROM videos_cleaned
WHERE channel_name IS NOT NULL
GROUP BY ALL
