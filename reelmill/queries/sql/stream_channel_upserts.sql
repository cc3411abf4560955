SELECT DISTINCT ON (channel_id) * EXCLUDE (update_id), update_id AS last_update_id
FROM (SELECT * FROM channels UNION ALL BY NAME SELECT * FROM channel_updates)
ORDER BY update_id DESC NULLS LAST
