WITH filled AS (SELECT * REPLACE (coalesce(upload_hour, 0) AS upload_hour) FROM videos_cleaned),
videos_cleaned AS (SELECT * FROM filled),
panels(page, panel, row_count) AS (
    SELECT 'sidebar', 'dataset_status', count(*) FROM {{dataset_status}}
    UNION ALL
    SELECT 'overview', 'dashboard_overview', count(*) FROM {{dashboard_overview}}
    UNION ALL
    SELECT 'overview', 'video_counts_by_dimension', count(*) FROM {{video_counts_by_dimension}}
    UNION ALL
    SELECT 'overview', 'category_averages', count(category) FROM {{category_averages}}
    UNION ALL
    SELECT 'timing', 'engagement_heatmap', count(*) FROM {{engagement_heatmap}}
    UNION ALL
    SELECT 'timing', 'best_upload_slot', count(*) FROM {{best_upload_slot}}
    UNION ALL
    SELECT 'timing', 'views_by_hour', count(*) FROM {{views_by_hour}}
    UNION ALL
    SELECT 'timing', 'day_ranking', count(*) FROM {{day_ranking}}
    UNION ALL
    SELECT 'leaderboard', 'channel_leaderboard', count(*) FROM {{channel_leaderboard}}
    UNION ALL
    SELECT 'leaderboard', 'top_channels_by_views', count(*) FROM {{top_channels_by_views}}
    UNION ALL
    SELECT 'leaderboard', 'rising_stars', count(*) FROM {{rising_stars}}
    UNION ALL
    SELECT 'explorer', 'explore_videos', count(*) FROM {{explore_videos}}
    UNION ALL
    SELECT 'deep_dive', 'category_deep_dive', count(*) FROM {{category_deep_dive}}
    UNION ALL
    SELECT 'deep_dive', 'engagement_box_stats', count(*) FROM {{engagement_box_stats}}
)
SELECT * FROM panels
