SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY sum(units) / count(*) DESC, channel_id, channel_name)::INTEGER
           AS board_rank,
       channel_id, channel_name, sum(units) / (count(*) * 10000) AS avg_engagement,
       sum(view_count)::BIGINT AS total_views, count(*) AS video_count
FROM {{scoped_fact}}
WHERE channel_name IS NOT NULL
GROUP BY category, channel_id, channel_name
QUALIFY board_rank <= 20
