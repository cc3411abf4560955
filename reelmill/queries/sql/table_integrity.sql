WITH counts AS (
    SELECT 'channels' AS table_name, count(*) AS row_count,
           count(*) - count(channel_id) AS key_is_filled,
           count(channel_id) - count(DISTINCT channel_id) AS key_is_unique
    FROM channels
    UNION ALL BY NAME
    SELECT 'videos' AS table_name, count(*) AS row_count,
           count(*) - count(video_id) AS key_is_filled,
           count(video_id) - count(DISTINCT video_id) AS key_is_unique,
           count(*) - count(c.channel_id) AS channel_is_stored,
           count(title) - count(*) FILTER (title_length = length(title)) AS length_matches_title,
           count(title) - count(*) FILTER (
               title_word_count = len(regexp_extract_all(title, '[^\s\pZ]+'))
           ) AS words_match_title,
           count(like_count = view_count) FILTER (like_to_view_ratio IS DISTINCT FROM if(
               view_count <= 0, 0, coalesce(try_cast(
                   (like_count::HUGEINT * 2000000 + sign(like_count) * view_count)
                   // (view_count::HUGEINT * 2) * 0.0001 AS DECIMAL(10, 4)), NULL)
           )) AS ratio_matches_likes,
           count(comment_count = view_count) FILTER (comment_to_view_ratio IS DISTINCT FROM if(
               view_count <= 0, 0, coalesce(try_cast(
                   (comment_count::HUGEINT * 2000000 + sign(comment_count) * view_count)
                   // (view_count::HUGEINT * 2) * 0.0001 AS DECIMAL(10, 4)), NULL)
           )) AS ratio_matches_comments,
           count(published_at) - count(*) FILTER (upload_hour = hour(published_at))
               AS hour_matches_time,
           count(published_at) - count(*) FILTER (upload_day = dayname(published_at))
               AS day_matches_time
    FROM videos LEFT JOIN (SELECT DISTINCT channel_id FROM channels) c USING (channel_id)
    UNION ALL BY NAME
    SELECT 'videos_cleaned' AS table_name, count(*) AS row_count,
           count(*) - count(video_id) AS key_is_filled,
           count(video_id) - count(DISTINCT video_id) AS key_is_unique,
           count(*) - count(c.channel_id) AS channel_is_stored,
           count(title) - count(*) FILTER (title_length = length(title)) AS length_matches_title,
           count(title) - count(*) FILTER (
               title_word_count = len(regexp_extract_all(title, '[^\s\pZ]+'))
           ) AS words_match_title,
           count(like_count = view_count) FILTER (like_to_view_ratio IS DISTINCT FROM if(
               view_count <= 0, 0, coalesce(try_cast(
                   (like_count::HUGEINT * 2000000 + sign(like_count) * view_count)
                   // (view_count::HUGEINT * 2) * 0.0001 AS DECIMAL(10, 4)), 0)
           )) AS ratio_matches_likes,
           count(comment_count = view_count) FILTER (comment_to_view_ratio IS DISTINCT FROM if(
               view_count <= 0, 0, coalesce(try_cast(
                   (comment_count::HUGEINT * 2000000 + sign(comment_count) * view_count)
                   // (view_count::HUGEINT * 2) * 0.0001 AS DECIMAL(10, 4)), 0)
           )) AS ratio_matches_comments,
           count(published_at) - count(*) FILTER (upload_hour = hour(published_at))
               AS hour_matches_time,
           count(published_at) - count(*) FILTER (upload_day = dayname(published_at))
               AS day_matches_time,
           count(*) - count(*) FILTER (view_count > 0 AND duration_seconds >= 30)
               AS passes_cleaning,
           count(*) FILTER (performance_tier IS DISTINCT FROM CASE
               WHEN view_count >= 1000000 THEN 'Viral'
               WHEN view_count >= 100000 THEN 'High'
               WHEN view_count >= 10000 THEN 'Medium'
               ELSE 'Low'
           END) AS tier_matches_views,
           count(*) FILTER (duration_category IS DISTINCT FROM CASE
               WHEN duration_seconds <= 180 THEN 'Short'
               WHEN duration_seconds > 600 THEN 'Long'
               ELSE 'Medium'
           END) AS class_matches_duration
    FROM videos_cleaned LEFT JOIN (SELECT DISTINCT channel_id FROM channels) c USING (channel_id)
)
SELECT table_name, rule, row_count, violations
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME rule VALUE violations
)
