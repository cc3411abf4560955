-- The videos that cleaning keeps, with their channel's columns.
SELECT v.*, c.* EXCLUDE (channel_id, collected_at)
FROM videos v JOIN channels c USING (channel_id)
WHERE view_count > 0 AND duration_seconds >= 30
