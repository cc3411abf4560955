WITH shape AS (
    SELECT min(view_count) AS low, max(view_count) AS high, if(low = high, 1, 30) AS k
    FROM videos_cleaned
    WHERE view_count > 0
    HAVING count(*) > 0
), bins AS (
    SELECT (i + 1)::INTEGER AS bin_no, low * pow(high / low, i / k) AS bin_low,
           low * pow(high / low, (i + 1) / k) AS bin_high, k
    FROM (SELECT *, unnest(range(k)) AS i FROM shape)
)
-- The factor keeps a whole-numbered edge from being lifted above its number by rounding.
SELECT bin_no, bin_low, bin_high,
       (SELECT count(*) FROM videos_cleaned
        WHERE view_count >= bin_low * (1 - 1e-14)
          AND (view_count < bin_high * (1 - 1e-14) OR bin_no = k)) AS video_count
FROM bins
