SELECT upload_day, upload_hour, count(*) AS videos_count,
       avg(engagement_rate) AS avg_engagement_rate, avg(view_count) AS avg_views
FROM videos_cleaned
WHERE upload_day IS NOT NULL AND upload_hour IS NOT NULL
GROUP BY ALL
