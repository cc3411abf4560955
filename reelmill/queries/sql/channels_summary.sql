SELECT channel_id, channel_name, subscriber_count, total_video_count, total_channel_views, country,
       sum(view_count)::BIGINT AS total_views, avg(view_count) AS avg_views,
       avg(engagement_rate) AS avg_engagement_rate, count(*) AS videos_count
FROM videos_cleaned
WHERE channel_name IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
