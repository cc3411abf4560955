WITH months AS (
    SELECT category, date_trunc('month', published_at)::DATE AS month_start,
           sum(view_count)::BIGINT AS views
    FROM {{scoped_fact}}
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (latest.category)
       latest.category, latest.month_start, latest.views AS current_views,
       previous.views AS previous_views,
       100 * (latest.views - previous.views)::DOUBLE / nullif(previous.views, 0) AS growth_pct
FROM months latest
LEFT JOIN months previous
    ON previous.category IS NOT DISTINCT FROM latest.category
    AND previous.month_start = latest.month_start - INTERVAL 1 MONTH
ORDER BY latest.month_start DESC
