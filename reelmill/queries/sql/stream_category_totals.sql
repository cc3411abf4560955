WITH states AS (
    SELECT DISTINCT ON (video_id) lower(category) AS category, view_count
    FROM (SELECT * FROM videos UNION ALL BY NAME SELECT * FROM video_updates)
    ORDER BY update_id DESC NULLS LAST
)
SELECT category, count(*) AS video_count, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(*) FILTER (view_count >= 1000000) AS viral_videos
FROM states
GROUP BY category
