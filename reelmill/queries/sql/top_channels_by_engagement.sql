SELECT channel_id, channel_name, sum(units) / (count(*) * 10000) AS avg_engagement_rate,
       count(*) AS video_count
FROM {{fact_with_units}}
GROUP BY ALL
HAVING video_count >= 5
ORDER BY avg_engagement_rate DESC, channel_id, channel_name
LIMIT 10
