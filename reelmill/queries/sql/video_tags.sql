-- One row per video and each of its different tags.
SELECT DISTINCT * EXCLUDE (piece), lower(trim(piece, ' ')) AS tag
FROM (
    SELECT video_id, channel_id, category, view_count, engagement_rate,
           unnest(string_split(tags, ',')) AS piece
    FROM videos_cleaned
)
WHERE tag NOT IN ('', 'no_tags')
