SELECT upload_day, avg(engagement_rate) AS avg_engagement_rate FROM videos_cleaned GROUP BY ALL
