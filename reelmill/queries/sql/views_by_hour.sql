SELECT upload_hour, avg(view_count) AS avg_view_count FROM videos_cleaned GROUP BY ALL
