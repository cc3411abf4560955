-- Each stage's result takes the place of the stored table for the stages after it.
WITH new_channels AS {{collect_channels}},
new_videos AS {{collected_videos}},
channels AS (SELECT * FROM new_channels),
videos AS (SELECT * FROM new_videos),
new_fact AS {{refreshed_fact}},
videos_cleaned AS (SELECT * FROM new_fact)
SELECT * FROM {{category_summary}}
