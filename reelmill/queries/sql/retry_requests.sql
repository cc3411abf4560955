WITH first_named AS (
    SELECT DISTINCT ON (run_id, channel_id) run_id, channel_id, category
    FROM {{normalize_videos}}
    ORDER BY seq, item_pos
), wanted AS (
    SELECT run_id, category, 'videos.list' AS endpoint, video_id AS id FROM {{unfetched_videos}}
    UNION ALL
    SELECT run_id, category, 'channels.list', channel_id
    FROM first_named JOIN {{missing_channels}} m USING (run_id, channel_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, category, endpoint ORDER BY id) AS place
    FROM wanted
)
SELECT run_id, category, endpoint, (place - 1) // 50 + 1 AS request_no,
       count(*) AS id_count, string_agg(id, ',' ORDER BY id) AS ids
FROM placed
GROUP BY ALL
