-- Per channel, n times the sum of squared deviations of its views, as an exact integer.
SELECT channel_id, channel_name, count(*) AS video_count,
       count(*) * sum(view_count::HUGEINT * view_count) - sum(view_count) * sum(view_count) AS spread
FROM videos_cleaned
GROUP BY ALL
