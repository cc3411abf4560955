SELECT *, rank() OVER (PARTITION BY category ORDER BY total_views DESC) AS views_rank
FROM (
    SELECT category, channel_id, channel_name, sum(view_count)::BIGINT AS total_views
    FROM videos_cleaned
    GROUP BY ALL
)
