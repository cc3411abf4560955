WITH reports(report_no, report_name, row_count) AS (
    SELECT 1, 'top_videos_per_category', count(*) FROM {{top_videos_per_category}}
    UNION ALL SELECT 2, 'category_averages', count(*) FROM {{category_averages}}
    UNION ALL SELECT 3, 'views_by_hour', count(*) FROM {{views_by_hour}}
    UNION ALL SELECT 4, 'engagement_by_day', count(*) FROM {{engagement_by_day}}
    UNION ALL SELECT 5, 'tier_crosstab', count(*) FROM {{tier_crosstab}}
    UNION ALL SELECT 6, 'top_channels_by_engagement', count(*) FROM {{top_channels_by_engagement}}
    UNION ALL SELECT 7, 'weekly_growth', count(*) FROM {{weekly_growth}}
    UNION ALL SELECT 8, 'channel_rank_by_views', count(*) FROM {{channel_rank_by_views}}
    UNION ALL SELECT 9, 'running_video_total', count(*) FROM {{running_video_total}}
    UNION ALL SELECT 10, 'above_category_average', count(*) FROM {{above_category_average}}
    UNION ALL SELECT 11, 'channels_above_category', count(*) FROM {{channels_above_category}}
    UNION ALL SELECT 12, 'top_tags', count(*) FROM {{top_tags}}
    UNION ALL SELECT 13, 'engagement_deciles', count(*) FROM {{engagement_deciles}}
    UNION ALL SELECT 14, 'views_by_title_length', count(*) FROM {{views_by_title_length}}
    UNION ALL SELECT 15, 'consistent_channels', count(*) FROM {{consistent_channels}}
    UNION ALL SELECT 16, 'category_view_share', count(*) FROM {{category_view_share}}
    UNION ALL SELECT 17, 'recent_vs_older', count(*) FROM {{recent_vs_older}}
    UNION ALL SELECT 18, 'duration_performance', count(*) FROM {{duration_performance}}
    UNION ALL SELECT 19, 'top_channel_quintile', count(*) FROM {{top_channel_quintile}}
    UNION ALL SELECT 20, 'category_scorecard', count(*) FROM {{category_scorecard}}
)
SELECT * FROM reports
