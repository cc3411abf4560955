SELECT category, count(*) AS viral_videos, 100 * count(*) / sum(count(*)) OVER () AS pct_of_viral
FROM videos_cleaned
WHERE performance_tier = 'Viral' AND category IS NOT NULL
GROUP BY category
