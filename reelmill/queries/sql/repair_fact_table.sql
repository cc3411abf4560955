WITH repaired AS (
    SELECT f.* REPLACE (
        if(c.channel_id IS NULL, f.channel_name, c.channel_name) AS channel_name,
        if(c.channel_id IS NULL, f.country, c.country) AS country,
        if(c.channel_id IS NULL, f.subscriber_count, coalesce(c.subscriber_count, 0))
            AS subscriber_count,
        if(c.channel_id IS NULL, f.total_video_count, coalesce(c.total_video_count, 0))
            AS total_video_count,
        if(c.channel_id IS NULL, f.total_channel_views, coalesce(c.total_channel_views, 0))
            AS total_channel_views,
        coalesce(hour(published_at), upload_hour)::INTEGER AS upload_hour,
        coalesce(dayname(published_at), upload_day) AS upload_day,
        coalesce(length(title), title_length)::INTEGER AS title_length,
        coalesce(len(regexp_extract_all(title, '[^\s\pZ]+')), title_word_count)::INTEGER
            AS title_word_count,
        CASE WHEN like_count IS NULL OR view_count IS NULL THEN like_to_view_ratio
             WHEN view_count <= 0 THEN 0
             ELSE coalesce(try_cast(
                 (like_count::HUGEINT * 2000000 + sign(like_count) * view_count)
                 // (view_count::HUGEINT * 2) * 0.0001 AS DECIMAL(10, 4)), 0)
        END::DECIMAL(10, 4) AS like_to_view_ratio,
        CASE WHEN comment_count IS NULL OR view_count IS NULL THEN comment_to_view_ratio
             WHEN view_count <= 0 THEN 0
             ELSE coalesce(try_cast(
                 (comment_count::HUGEINT * 2000000 + sign(comment_count) * view_count)
                 // (view_count::HUGEINT * 2) * 0.0001 AS DECIMAL(10, 4)), 0)
        END::DECIMAL(10, 4) AS comment_to_view_ratio,
        CASE WHEN view_count IS NULL THEN performance_tier WHEN view_count < 10000 THEN 'Low'
             WHEN view_count < 100000 THEN 'Medium' WHEN view_count < 1000000 THEN 'High'
             ELSE 'Viral' END AS performance_tier,
        CASE WHEN duration_seconds IS NULL THEN duration_category
             WHEN duration_seconds <= 180 THEN 'Short' WHEN duration_seconds <= 600 THEN 'Medium'
             ELSE 'Long' END AS duration_category
    )
    FROM videos_cleaned f
    LEFT JOIN channels c ON c.channel_id = f.channel_id
)
SELECT video_id, channel_id, channel_name, upload_hour, upload_day, title_length, title_word_count,
       engagement_rate, like_to_view_ratio, comment_to_view_ratio, subscriber_count,
       total_video_count, total_channel_views, country, performance_tier, duration_category,
       video_id IN (SELECT video_id FROM (FROM repaired EXCEPT FROM videos_cleaned)) AS was_changed
FROM repaired
