SELECT upload_day,
       row_number() OVER (ORDER BY sum(units) / count(*) DESC, day_no, upload_day)::INTEGER
           AS day_rank,
       avg(engagement_rate) AS avg_engagement, avg(view_count) AS avg_views
FROM {{fact_with_units}} f LEFT JOIN {{weekday_numbers}} d USING (upload_day)
WHERE upload_day IS NOT NULL
GROUP BY upload_day, day_no
