SELECT category, video_id, title, channel_name, engagement_rate
FROM videos_cleaned
WHERE category IS NOT NULL
WINDOW peers AS (PARTITION BY category)
QUALIFY engagement_rate * count(*) OVER peers > sum(engagement_rate) OVER peers
