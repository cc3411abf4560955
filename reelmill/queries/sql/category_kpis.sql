WITH slots AS (
    SELECT DISTINCT ON (category)
           category, upload_day AS best_day, coalesce(upload_hour, 0) AS best_hour,
           avg(engagement_rate) AS best_slot_engagement
    FROM {{fact_with_units}} f LEFT JOIN {{weekday_numbers}} d USING (upload_day)
    WHERE upload_day IS NOT NULL
    GROUP BY category, day_no, best_day, best_hour
    ORDER BY sum(units) / count(*) DESC, day_no, best_day, best_hour
), figures AS (
    SELECT category, count(*) AS video_count, avg(engagement_rate) AS avg_engagement,
           avg(view_count) AS avg_views,
           100 * count(*) FILTER (performance_tier = 'Viral') / count(*) AS viral_pct
    FROM videos_cleaned
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM figures LEFT JOIN slots USING (category)
