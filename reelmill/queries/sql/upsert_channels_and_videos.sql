SELECT DISTINCT ON (video_id) * EXCLUDE (update_id)
FROM (
    SELECT * FROM videos
    UNION ALL BY NAME
    SELECT * FROM video_updates SEMI JOIN {{upsert_channels}} c USING (channel_id)
)
ORDER BY update_id DESC NULLS LAST
