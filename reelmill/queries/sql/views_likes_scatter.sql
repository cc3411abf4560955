SELECT video_id, category, view_count, like_count,
       (SELECT nullif(corr(view_count, like_count), 'NaN') FROM videos_cleaned) AS pearson_r
FROM videos_cleaned
WHERE like_count IS NOT NULL AND category IS NOT NULL
ORDER BY md5(video_id), video_id
LIMIT 2000
