SELECT dimension, label, count(*) AS video_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS pct_of_dimension
FROM videos_cleaned UNPIVOT (label FOR dimension IN (category, performance_tier, upload_day))
GROUP BY dimension, label
