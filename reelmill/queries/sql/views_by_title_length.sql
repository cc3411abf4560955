SELECT coalesce(low || '-' || high, '100+') AS title_length_bucket,
       avg(view_count) AS avg_views, count(*) AS video_count
FROM videos_cleaned
LEFT JOIN (VALUES (0, 30), (31, 60), (61, 100)) classes(low, high)
    ON title_length BETWEEN low AND high
GROUP BY ALL
