WITH weeks AS (
    SELECT category, date_trunc('week', published_at)::DATE AS week_start,
           sum(view_count)::BIGINT AS weekly_views
    FROM videos_cleaned
    GROUP BY ALL
), paired AS (
    SELECT *, lag(weekly_views) OVER (PARTITION BY category ORDER BY week_start NULLS FIRST) AS base,
           (weekly_views - base)::HUGEINT AS change
    FROM weeks
)
SELECT category, week_start, weekly_views, base AS previous_week_views,
       change::BIGINT AS week_over_week_growth_views,
       sign(change) * sign(base) * ((20000 * abs(change) + abs(base)) // nullif(2 * abs(base), 0))
           / 100 AS week_over_week_growth_pct
FROM paired
