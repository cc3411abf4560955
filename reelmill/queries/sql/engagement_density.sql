WITH shape AS (
    SELECT min(rate) AS low, max(rate) AS high, stddev_samp(rate) * pow(count(*), -0.2) AS h
    FROM (SELECT engagement_rate::DOUBLE AS rate FROM videos_cleaned)
    HAVING low < high
), grid AS (
    SELECT (i + 1)::INTEGER AS point_no, low + i * (high - low) / 199 AS grid_value, h
    FROM (SELECT *, unnest(range(200)) AS i FROM shape)
), curve AS (
    SELECT *, (SELECT avg(exp(-pow((grid_value - engagement_rate::DOUBLE) / h, 2) / 2))
               FROM videos_cleaned) / (h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point_no, grid_value, if(height < 1e-30, 0, height) AS density FROM curve
