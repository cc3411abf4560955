SELECT run_id, video_id, category, seq,
       count(*) OVER (PARTITION BY run_id, category ORDER BY seq
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS accepted_before
FROM {{judged_videos}}
WHERE accepted
QUALIFY accepted_before < (SELECT ceil(500 / count(*)) FROM search_categories)
