-- All columns of the videos table after the response log is applied.
WITH fetched AS (
    SELECT DISTINCT ON (video_id) * EXCLUDE (run_id, seq, item_pos, accepted)
    FROM {{judged_videos}}
    WHERE accepted
    ORDER BY run_id DESC
)
SELECT * FROM fetched
UNION ALL BY NAME
SELECT * FROM videos ANTI JOIN fetched USING (video_id)
