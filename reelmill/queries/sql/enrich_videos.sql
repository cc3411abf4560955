SELECT channel_id, v.* EXCLUDE (channel_id), c.* EXCLUDE (channel_id, collected_at)
FROM videos v JOIN channels c USING (channel_id)
