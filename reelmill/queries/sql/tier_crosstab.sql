SELECT category,
       count(*) FILTER (performance_tier = 'Viral') AS viral_videos,
       count(*) FILTER (performance_tier = 'High') AS high_videos,
       count(*) FILTER (performance_tier = 'Medium') AS medium_videos,
       count(*) FILTER (performance_tier = 'Low') AS low_videos,
       count(*) AS total_videos
FROM videos_cleaned
GROUP BY ALL
