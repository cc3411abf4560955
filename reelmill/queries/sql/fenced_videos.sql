-- Each categorised video with its category's quartiles, and its side if it is an outlier.
-- In ten-thousandths, quartiles and fences are multiples of 1/8 and so exact as doubles.
WITH boxes AS (
    SELECT category, quantile_cont(units, [0.25, 0.5, 0.75]) AS q
    FROM {{fact_with_units}}
    GROUP BY ALL
)
SELECT video_id, category, engagement_rate, q,
       CASE WHEN units < q[1] - 1.5 * (q[3] - q[1]) THEN 'low'
            WHEN units > q[3] + 1.5 * (q[3] - q[1]) THEN 'high' END AS side
FROM {{fact_with_units}} f JOIN boxes USING (category)
