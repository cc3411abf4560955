SELECT total_videos, avg_engagement_rate, total_views, most_active_category
FROM {{dashboard_overview}}
