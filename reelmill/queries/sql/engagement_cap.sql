-- The interpolated 99th percentile of the passing videos' engagement, as an exact decimal.
WITH placed AS (
    SELECT engagement_rate,
           abs(100 * (row_number() OVER (ORDER BY engagement_rate) - 1)
               - 99 * (count(*) OVER () - 1)) AS hundredths_away
    FROM {{passing_videos}}
    WHERE engagement_rate IS NOT NULL
)
SELECT sum(engagement_rate * (100 - hundredths_away) * 0.01) AS cap
FROM placed
WHERE hundredths_away < 100
