SELECT unnest(['engagement_rate', 'view_count', 'like_to_view_ratio']) AS metric,
       NULL::VARCHAR AS category,
       unnest([median(engagement_rate::DOUBLE), median(view_count::DOUBLE),
               median(like_to_view_ratio::DOUBLE)]) AS median_value
FROM videos_cleaned
UNION ALL
SELECT 'engagement_rate', category, median(engagement_rate::DOUBLE)
FROM videos_cleaned
WHERE category IS NOT NULL
GROUP BY category
