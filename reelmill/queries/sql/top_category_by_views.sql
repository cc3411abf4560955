SELECT category, sum(view_count)::BIGINT AS total_views
FROM videos_cleaned
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY total_views DESC, category DESC
LIMIT 1
