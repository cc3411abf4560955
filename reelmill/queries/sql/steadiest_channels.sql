SELECT channel_id, channel_name,
       sqrt(spread / nullif(video_count * (video_count - 1), 0)) AS stddev_view_count, video_count
FROM {{channel_spreads}}
WHERE channel_name IS NOT NULL
ORDER BY stddev_view_count, channel_id, channel_name
LIMIT 10
