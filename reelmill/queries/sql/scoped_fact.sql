-- Each fact row under the null category, which means all rows, and under its own.
SELECT * REPLACE (NULL::VARCHAR AS category) FROM {{fact_with_units}}
UNION ALL
SELECT * FROM {{fact_with_units}} WHERE category IS NOT NULL
