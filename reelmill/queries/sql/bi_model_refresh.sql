-- A key is a list of texts. Empty text loads as null, and a key with a null matches nothing.
WITH summary_keys(summary_name, key) AS (
    SELECT 'channels_summary', [channel_id] FROM {{channels_summary}}
    UNION ALL SELECT 'category_summary', [category] FROM {{category_summary}}
    UNION ALL SELECT 'performance_tiers', [category, performance_tier] FROM {{performance_tiers}}
    UNION ALL SELECT 'timing_analysis', [upload_day, upload_hour::TEXT] FROM {{timing_analysis}}
), video_keys(summary_name, key, view_count) AS (
    SELECT 'channels_summary', [channel_id], view_count FROM videos_cleaned
    UNION ALL SELECT 'category_summary', [category], view_count FROM videos_cleaned
    UNION ALL
    SELECT 'performance_tiers', [category, performance_tier], view_count FROM videos_cleaned
    UNION ALL
    SELECT 'timing_analysis', [upload_day, upload_hour::TEXT], view_count FROM videos_cleaned
), targets AS (
    SELECT summary_name, key, count(*) AS matches
    FROM summary_keys
    WHERE len([part FOR part IN key IF part <> '']) = len(key)
    GROUP BY ALL
), names(summary_name) AS (
    VALUES ('channels_summary'), ('category_summary'), ('performance_tiers'), ('timing_analysis')
)
SELECT names.summary_name,
       (SELECT count(*) FROM targets t WHERE t.summary_name = names.summary_name AND t.matches > 1)
           AS repeated_keys,
       count(*) FILTER (matches = 1) AS matched_videos,
       count(*) FILTER (matches > 1) AS ambiguous_videos,
       count(video_keys.key) FILTER (matches IS NULL) AS unmatched_videos,
       coalesce(sum(view_count) FILTER (matches IS NULL), 0)::BIGINT AS unmatched_views
FROM names
LEFT JOIN video_keys USING (summary_name)
LEFT JOIN targets USING (summary_name, key)
GROUP BY names.summary_name
