SELECT category, count(*) AS total_videos, sum(view_count)::BIGINT AS total_views,
       avg(view_count) AS avg_views, avg(engagement_rate) AS avg_engagement_rate,
       count(*) FILTER (performance_tier = 'Viral') AS viral_videos,
       if(sum(sum(view_count)) OVER () > 0,
          100 * sum(view_count) / sum(sum(view_count)) OVER (), 0) AS pct_of_total_views
FROM videos_cleaned
GROUP BY category
QUALIFY category IS NOT NULL
