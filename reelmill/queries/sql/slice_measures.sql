SELECT grouping(category) = 0 AS by_category, grouping(performance_tier) = 0 AS by_tier,
       grouping(upload_hour) = 0 AS by_hour, category, performance_tier, upload_hour,
       count(*) AS video_count, avg(engagement_rate) AS avg_engagement_rate,
       100 * count(*) FILTER (performance_tier = 'Viral') / count(*) AS viral_pct
FROM videos_cleaned
GROUP BY CUBE (category, performance_tier, upload_hour)
HAVING count(*) > 0
