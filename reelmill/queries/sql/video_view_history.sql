WITH readings AS (
    SELECT video_id, collected_at, max(view_count) AS view_count
    FROM (
        SELECT video_id, collected_at, view_count FROM videos_cleaned
        UNION ALL SELECT video_id, collected_at, view_count FROM videos
        UNION ALL SELECT video_id, collected_at, view_count FROM video_updates
        UNION ALL SELECT video_id, collected_at, view_count FROM {{normalize_videos}}
    )
    WHERE collected_at IS NOT NULL AND view_count > 0
    GROUP BY ALL
)
SELECT *,
       lag(collected_at) OVER video AS previous_at,
       view_count - lag(view_count) OVER video AS views_gained,
       views_gained * 86400e6 / (epoch_us(collected_at) - epoch_us(previous_at)) AS views_per_day,
       lead(collected_at) OVER video IS NULL AS is_latest
FROM readings
WINDOW video AS (PARTITION BY video_id ORDER BY collected_at)
