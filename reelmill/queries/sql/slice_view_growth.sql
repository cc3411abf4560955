WITH months AS (
    SELECT {
               by_category: grouping(category) = 0,
               by_tier: grouping(performance_tier) = 0,
               by_hour: grouping(upload_hour) = 0,
               category: category, performance_tier: performance_tier, upload_hour: upload_hour
           } AS slice,
           date_trunc('month', published_at)::DATE AS month_start,
           sum(view_count)::BIGINT AS views
    FROM videos_cleaned
    WHERE published_at IS NOT NULL
    GROUP BY month_start, CUBE (category, performance_tier, upload_hour)
), latest AS (
    SELECT DISTINCT ON (slice) * FROM months ORDER BY month_start DESC
)
SELECT unnest(latest.slice), latest.month_start, latest.views AS current_views,
       previous.views AS previous_views,
       100 * (latest.views - previous.views)::DOUBLE / nullif(previous.views, 0) AS growth_pct
FROM latest
LEFT JOIN months previous
    ON previous.slice IS NOT DISTINCT FROM latest.slice
    AND previous.month_start = latest.month_start - INTERVAL 1 MONTH
