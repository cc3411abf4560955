SELECT video_id, title, channel_id, category, view_count, collected_at
FROM {{collected_videos}}
