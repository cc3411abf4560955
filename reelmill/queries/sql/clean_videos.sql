SELECT video_id, title, channel_id, channel_name,
       CASE WHEN category = '' THEN '' ELSE array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(category, '\pL+|\PL+')], ''
       ) END AS category,
       published_at, upload_hour, upload_day, view_count, like_count, comment_count,
       duration_seconds,
       coalesce(tags, 'no_tags') AS tags,
       coalesce(tag_count, 0) AS tag_count,
       coalesce(title_length, 0) AS title_length,
       coalesce(title_word_count, 0) AS title_word_count,
       coalesce(if(engagement_rate > cap, round(cap, 4), engagement_rate), 0)::DECIMAL(10, 4)
           AS engagement_rate,
       coalesce(like_to_view_ratio, 0)::DECIMAL(10, 4) AS like_to_view_ratio,
       coalesce(comment_to_view_ratio, 0)::DECIMAL(10, 4) AS comment_to_view_ratio,
       coalesce(subscriber_count, 0) AS subscriber_count,
       coalesce(total_video_count, 0) AS total_video_count,
       coalesce(total_channel_views, 0) AS total_channel_views,
       country,
       CASE WHEN view_count < 10000 THEN 'Low' WHEN view_count < 100000 THEN 'Medium'
            WHEN view_count < 1000000 THEN 'High' ELSE 'Viral' END AS performance_tier,
       CASE WHEN duration_seconds <= 180 THEN 'Short' WHEN duration_seconds <= 600 THEN 'Medium'
            ELSE 'Long' END AS duration_category,
       collected_at
FROM (SELECT *, {{engagement_cap}} AS cap FROM {{passing_videos}})
