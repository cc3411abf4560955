SELECT DISTINCT ON (video_id)
       video_id, run_id AS first_run_id, hits.category, collected_at AS first_seen_at,
       max(run_id) OVER (PARTITION BY video_id) AS last_run_id
FROM {{search_hits}} hits
JOIN response_log USING (run_id, seq)
ANTI JOIN videos USING (video_id)
ORDER BY run_id, seq
