SELECT category, video_id, title, channel_name, engagement_rate
FROM videos_cleaned
QUALIFY row_number() OVER (PARTITION BY category ORDER BY engagement_rate DESC, video_id) <= 10
