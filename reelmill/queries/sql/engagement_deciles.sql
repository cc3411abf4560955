SELECT tenth::INTEGER AS engagement_bucket, min(rate) AS bucket_min_engagement,
       max(rate) AS bucket_max_engagement, count(*) AS video_count
FROM (SELECT engagement_rate AS rate, ntile(10) OVER (ORDER BY rate) AS tenth FROM videos_cleaned)
GROUP BY ALL
