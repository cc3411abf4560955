WITH fetched AS (
    SELECT DISTINCT ON (channel_id) * EXCLUDE (run_id, seq, item_pos)
    FROM {{normalize_channels}}
    ORDER BY run_id DESC, seq, item_pos
)
SELECT * FROM fetched
UNION ALL BY NAME
SELECT * FROM channels ANTI JOIN fetched USING (channel_id)
