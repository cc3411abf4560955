-- Each video's first valid item in a run, and whether that run fetched its channel.
SELECT v.*, EXISTS (
    SELECT 1 FROM {{normalize_channels}} c WHERE c.run_id = v.run_id AND c.channel_id = v.channel_id
) AS accepted
FROM {{normalize_videos}} v
QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY seq, item_pos) = 1
