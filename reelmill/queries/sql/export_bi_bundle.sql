WITH exports(export_name, row_count, videos) AS (
    SELECT 'videos_cleaned', count(*), count(*) FROM videos_cleaned
    UNION ALL SELECT 'channels_summary', count(*), sum(videos_count) FROM {{channels_summary}}
    UNION ALL SELECT 'category_summary', count(*), sum(total_videos) FROM {{category_summary}}
    UNION ALL SELECT 'timing_analysis', count(*), sum(videos_count) FROM {{timing_analysis}}
    UNION ALL SELECT 'performance_tiers', count(*), sum(videos_count) FROM {{performance_tiers}}
)
SELECT export_name, row_count, coalesce(videos, 0)::BIGINT AS videos_covered FROM exports
