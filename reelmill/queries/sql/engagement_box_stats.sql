SELECT category, count(*) AS video_count,
       q[1] / 10000 AS q1, q[2] / 10000 AS q2, q[3] / 10000 AS q3,
       min(engagement_rate::DOUBLE) FILTER (side IS NULL) AS whisker_low,
       max(engagement_rate::DOUBLE) FILTER (side IS NULL) AS whisker_high,
       count(side) AS outlier_count
FROM {{fenced_videos}}
GROUP BY category, q
