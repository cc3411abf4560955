SELECT upload_day, coalesce(upload_hour, 0) AS upload_hour,
       sum(units) / (count(*) * 10000) AS avg_engagement, count(*) AS video_count
FROM {{fact_with_units}} f LEFT JOIN {{weekday_numbers}} d USING (upload_day)
WHERE upload_day IS NOT NULL
GROUP BY ALL
ORDER BY avg_engagement DESC, min(day_no), 1, 2
LIMIT 1
