SELECT video_id,
       CASE WHEN v.channel_id NOT IN (SELECT channel_id FROM channels) THEN 'no_channel'
            WHEN coalesce(v.view_count, 0) <= 0 THEN 'no_views'
            WHEN coalesce(v.duration_seconds, 0) < 30 THEN 'too_short' END AS reason,
       f.view_count AS fact_view_count,
       f.collected_at AS fact_collected_at,
       v.view_count AS current_view_count
FROM videos_cleaned f JOIN videos v USING (video_id)
WHERE reason IS NOT NULL
