SELECT category, sum(units) / (count(*) * 10000) AS avg_engagement_rate,
       abs(avg_engagement_rate - 4.5) AS benchmark_gap,
       if(avg_engagement_rate >= 4.5, 'above', 'below') AS benchmark_direction
FROM {{scoped_fact}}
GROUP BY category
