SELECT video_id, title, channel_name, category, view_count, engagement_rate, performance_tier
FROM videos_cleaned
WHERE regexp_matches(title, 'how.to|top [0-9]+', 'i')
  AND category IN ('Tech', 'Gaming', 'Education')
  AND performance_tier IN ('Viral', 'High')
  AND coalesce(upload_hour, 0) BETWEEN 0 AND 17
  AND view_count >= 250000
