SELECT category,
       row_number() OVER (
           PARTITION BY category
           ORDER BY avg_engagement DESC, video_count DESC, channel_id, channel_name
       )::INTEGER AS star_rank,
       channel_id, channel_name, avg_engagement, total_views, video_count
FROM {{channel_leaderboard}}
WHERE video_count >= 3
QUALIFY star_rank <= 5
