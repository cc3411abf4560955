WITH categories AS (
    SELECT category, count(*) AS videos, sum(units) / (count(*) * 10000) AS mean
    FROM {{fact_with_units}}
    WHERE category IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT coalesce(upload_hour, 0) AS hour, sum(view_count) / count(*) AS mean
    FROM videos_cleaned
    GROUP BY ALL
)
SELECT count(*) AS total_videos,
       sum(units) / (count(*) * 10000) AS avg_engagement_rate,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       (SELECT category FROM categories ORDER BY videos DESC, category LIMIT 1)
           AS most_active_category,
       (SELECT category FROM categories ORDER BY mean DESC, category LIMIT 1) AS best_category,
       (SELECT max(mean) FROM categories) AS best_category_engagement,
       (SELECT hour FROM hours ORDER BY mean DESC, hour LIMIT 1) AS peak_upload_hour,
       abs(avg_engagement_rate - 4.5) AS benchmark_gap,
       CASE avg_engagement_rate >= 4.5 WHEN true THEN 'above' WHEN false THEN 'below' END
           AS benchmark_direction
FROM {{fact_with_units}}
