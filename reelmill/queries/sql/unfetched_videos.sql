SELECT run_id, video_id, category
FROM {{first_seen_videos}} hit
WHERE NOT EXISTS (
    SELECT 1 FROM {{log_items}} i
    WHERE i.endpoint = 'videos.list' AND i.run_id = hit.run_id AND i.item.id = hit.video_id
)
