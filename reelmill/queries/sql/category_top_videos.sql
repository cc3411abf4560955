SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY engagement_rate DESC, video_id))::INTEGER
           AS video_rank,
       video_id, title, channel_name, view_count, engagement_rate, performance_tier
FROM videos_cleaned
WHERE category IS NOT NULL
QUALIFY video_rank <= 5
