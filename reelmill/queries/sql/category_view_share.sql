SELECT category, views::BIGINT AS category_views,
       ((20000 * views + everything) // nullif(2 * everything, 0)) / 100 AS pct_of_total_views
FROM (
    SELECT category, sum(view_count) AS views, sum(sum(view_count)) OVER () AS everything
    FROM videos_cleaned
    GROUP BY category
)
