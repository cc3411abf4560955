SELECT coalesce(upload_hour, 0) AS upload_hour, sum(view_count) / count(*) AS avg_view_count
FROM videos_cleaned
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 1
