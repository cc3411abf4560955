SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY sum(view_count) DESC, channel_id, channel_name)::INTEGER
           AS views_rank,
       channel_id, channel_name, sum(view_count)::BIGINT AS total_views
FROM {{scoped_fact}}
WHERE channel_name IS NOT NULL
GROUP BY category, channel_id, channel_name
QUALIFY views_rank <= 10
