SELECT video_id, title, channel_id, category, published_at, view_count, like_count, comment_count,
       collected_at
FROM {{collected_videos}}
