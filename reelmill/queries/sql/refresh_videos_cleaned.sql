SELECT video_id, channel_id, channel_name, category, view_count, tags, engagement_rate,
       performance_tier, duration_category, collected_at
FROM {{refreshed_fact}}
