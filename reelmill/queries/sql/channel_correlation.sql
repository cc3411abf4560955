SELECT count(*) AS channel_count,
       nullif(corr(subscriber_count, avg_video_views), 'NaN') AS pearson_r
FROM {{channel_reach}}
