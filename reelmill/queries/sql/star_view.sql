SELECT video_id, view_count, engagement_rate,
       ch.videos_count AS channel_videos,
       ch.total_views AS channel_total_views,
       ch.avg_engagement_rate AS channel_avg_engagement,
       cat.total_videos AS category_videos,
       cat.total_views AS category_total_views,
       cat.avg_engagement_rate AS category_avg_engagement,
       slot.videos_count AS slot_videos,
       slot.avg_views AS slot_avg_views,
       slot.avg_engagement_rate AS slot_avg_engagement,
       tier.videos_count AS tier_videos,
       tier.pct_of_category AS tier_pct_of_category
FROM videos_cleaned
LEFT JOIN {{channels_summary}} ch USING (
    channel_id, channel_name, subscriber_count, total_video_count, total_channel_views, country
)
LEFT JOIN {{category_summary}} cat USING (category)
LEFT JOIN {{timing_analysis}} slot USING (upload_day, upload_hour)
LEFT JOIN {{performance_tiers}} tier USING (category, performance_tier)
