SELECT run_id, seq, item_pos, item.id AS item_id, reason
FROM {{checked_video_items}}
WHERE reason IS NOT NULL
