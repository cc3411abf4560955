SELECT channel_id, channel_name, sqrt(spread / (video_count * video_count)) AS stddev_view_count,
       video_count
FROM {{channel_spreads}}
WHERE video_count >= 5
ORDER BY stddev_view_count, channel_id, channel_name
LIMIT 10
