WITH shape AS (
    SELECT count(*) AS n, min(units) AS low, max(units) - min(units) AS span,
           quantile_cont(units, 0.75) - quantile_cont(units, 0.25) AS iqr
    FROM {{fact_with_units}}
    HAVING n > 0
), bins AS (
    SELECT *, unnest(range(k)) AS i
    FROM (
        SELECT *, if(span = 0, 1, least(200, ceil(
            greatest(log2(n) + 1, span * cbrt(n) / nullif(2 * iqr, 0))
        )))::BIGINT AS k
        FROM shape
    )
)
SELECT (i + 1)::INTEGER AS bin_no,
       (low + i * span / k) / 10000 AS bin_low,
       (low + (i + 1) * span / k) / 10000 AS bin_high,
       (SELECT count(*) FROM {{fact_with_units}}
        WHERE (units - low) * k >= i * span AND ((units - low) * k < (i + 1) * span OR i = k - 1)
       ) AS video_count
FROM bins
