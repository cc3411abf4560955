WITH names AS (
    SELECT unnest(['view_count', 'like_count', 'comment_count', 'duration_seconds', 'title_length',
                   'tag_count', 'engagement_rate', 'subscriber_count']) AS name
), measures AS (
    SELECT video_id, name, value::DOUBLE AS value
    FROM videos_cleaned UNPIVOT (value FOR name IN (
        view_count, like_count, comment_count, duration_seconds, title_length, tag_count,
        engagement_rate, subscriber_count
    ))
), pairs AS (
    SELECT x.name AS x_column, y.name AS y_column, count(*) AS n,
           CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
                THEN corr(x.value, y.value) END AS pearson_r
    FROM measures x JOIN measures y USING (video_id)
    GROUP BY ALL
)
SELECT x_column, y_column, coalesce(n, 0) AS pair_count, pearson_r,
       coalesce(abs(pearson_r) > 0.5, false) AS is_strong
FROM (SELECT name AS x_column, unnest((SELECT list(name) FROM names)) AS y_column FROM names) cells
LEFT JOIN pairs USING (x_column, y_column)
