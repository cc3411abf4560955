SELECT run_id, channel_id, count(DISTINCT video_id) AS video_count,
       channel_id IN (SELECT channel_id FROM channels) AS is_stored
FROM {{normalize_videos}} v
ANTI JOIN {{normalize_channels}} c USING (run_id, channel_id)
GROUP BY run_id, channel_id
