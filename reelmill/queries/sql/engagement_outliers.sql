SELECT video_id, category, engagement_rate, side FROM {{fenced_videos}} WHERE side IS NOT NULL
