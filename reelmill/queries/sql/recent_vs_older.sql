SELECT if(published_at >= TIMESTAMP '2025-07-01' - INTERVAL 30 DAY, 'Last 30 days', 'Older')
           AS period_group,
       count(*) AS video_count, avg(engagement_rate) AS avg_engagement_rate,
       avg(view_count) AS avg_views
FROM videos_cleaned
GROUP BY ALL
