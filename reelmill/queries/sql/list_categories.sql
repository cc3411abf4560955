SELECT DISTINCT category FROM videos_cleaned WHERE category IS NOT NULL
