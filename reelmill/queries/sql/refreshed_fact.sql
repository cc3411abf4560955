-- All columns of the fact table after a cleaning is upserted into it.
WITH cleaned AS {{clean_videos}}
SELECT * FROM cleaned
UNION ALL BY NAME
SELECT * FROM videos_cleaned ANTI JOIN cleaned USING (video_id)
