SELECT category, avg(engagement_rate) AS avg_engagement_rate, avg(view_count) AS avg_view_count,
       avg(like_to_view_ratio) AS avg_like_to_view_ratio
FROM videos_cleaned
GROUP BY ALL
