WITH fact AS {{fact_with_units}},
findings(insight_no, label, figure) AS (
    (SELECT 1, category, sum(units) / (count(*) * 10000) FROM fact
     WHERE category IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL
    (SELECT 2, category, sum(view_count) / count(*) FROM fact
     WHERE category IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL
    SELECT 3, NULL, avg(if(performance_tier = 'Viral', 100, 0)) FROM fact
    UNION ALL
    (SELECT 4, upload_day || ' ' || upload_hour || ':00', sum(units) / (count(*) * 10000)
     FROM fact LEFT JOIN {{weekday_numbers}} d USING (upload_day)
     WHERE upload_day IS NOT NULL AND upload_hour IS NOT NULL
     GROUP BY day_no, upload_day, upload_hour
     ORDER BY 3 DESC, day_no, upload_day, upload_hour LIMIT 1)
    UNION ALL
    SELECT 5, NULL, median(engagement_rate::DOUBLE) FROM fact
    UNION ALL
    SELECT 6, NULL, median(like_to_view_ratio::DOUBLE) FROM fact
    UNION ALL
    (SELECT 7, duration_category, sum(units) / (count(*) * 10000) FROM fact
     GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL
    (SELECT 8, channel_name, stddev_view_count FROM {{steadiest_channels}}
     WHERE video_count > 1 ORDER BY 3, channel_id, 2 LIMIT 1)
    UNION ALL
    SELECT 9, NULL, coalesce(max(top_share_pct), 0) FROM {{most_viewed_videos}}
    UNION ALL
    SELECT 10, NULL, nullif(corr(subscriber_count, view_count), 'NaN') FROM fact
)
SELECT insight_no::INTEGER AS insight_no, label, figure
FROM range(1, 11) numbers(insight_no) LEFT JOIN findings USING (insight_no)
