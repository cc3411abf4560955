WITH videos_cleaned AS {{clean_videos}}
SELECT * FROM {{category_scorecard}}
