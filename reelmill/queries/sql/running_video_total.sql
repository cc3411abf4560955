SELECT *, (sum(videos_per_day) OVER (ORDER BY published_date NULLS FIRST))::BIGINT
              AS running_total_videos
FROM (
    SELECT published_at::DATE AS published_date, count(*) AS videos_per_day
    FROM videos_cleaned
    GROUP BY ALL
)
