WITH labelled AS (
    UNPIVOT {{fact_with_units}}
    ON category, duration_category, upload_day INTO NAME dimension VALUE label
), means AS (
    SELECT dimension, label, sum(units) / (count(*) * 10000) AS engagement_rate,
           sum(view_count) / count(*) AS view_count
    FROM labelled
    GROUP BY dimension, label
)
SELECT DISTINCT ON (dimension, metric) dimension, metric, label, mean_value
FROM (UNPIVOT means ON engagement_rate, view_count INTO NAME metric VALUE mean_value)
ORDER BY
    mean_value DESC,
    if(dimension = 'upload_day', list_position(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], label
    ), 0),
    label
