-- CSV cannot tell empty text from null; everything else survives.
SELECT * REPLACE (
    nullif(video_id, '') AS video_id,
    nullif(title, '') AS title,
    nullif(channel_id, '') AS channel_id,
    nullif(channel_name, '') AS channel_name,
    nullif(category, '') AS category,
    nullif(upload_day, '') AS upload_day,
    nullif(tags, '') AS tags,
    nullif(country, '') AS country,
    nullif(performance_tier, '') AS performance_tier,
    nullif(duration_category, '') AS duration_category
)
FROM videos_cleaned
