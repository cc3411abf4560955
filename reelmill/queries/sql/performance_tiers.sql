SELECT category, performance_tier, count(*) AS videos_count,
       (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_total_videos,
       100 * videos_count / category_total_videos AS pct_of_category
FROM videos_cleaned
WHERE category IS NOT NULL
GROUP BY category, performance_tier
