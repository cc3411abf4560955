WITH response_log AS {{backup_calls}},
restored_videos AS (
    SELECT DISTINCT ON (video_id) * FROM {{judged_videos}} WHERE accepted ORDER BY run_id DESC
), restored_channels AS (
    SELECT DISTINCT ON (channel_id) channel_id, channel_name
    FROM {{normalize_channels}}
    ORDER BY run_id DESC, seq, item_pos
)
SELECT video_id, title, channel_id, channel_name, category, view_count, collected_at
FROM restored_videos JOIN restored_channels USING (channel_id)
