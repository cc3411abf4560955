WITH video_counts AS (
    SELECT run_id, category, count(*) FILTER (accepted) AS taken, count(*) AS seen
    FROM {{judged_videos}}
    GROUP BY run_id, category
), channel_counts AS (
    SELECT run_id, category, count(*) AS fetched
    FROM (
        SELECT DISTINCT ON (run_id, item.id) run_id, category
        FROM {{log_items}}
        WHERE endpoint = 'channels.list' AND item.id <> ''
        ORDER BY seq, item_pos
    )
    GROUP BY run_id, category
)
SELECT run_id, category,
       coalesce(sum(taken), 0)::BIGINT AS videos_accepted,
       coalesce(sum(seen - taken), 0)::BIGINT AS videos_skipped,
       coalesce(sum(fetched), 0)::BIGINT AS channels_fetched
FROM (SELECT DISTINCT run_id, category FROM response_log) runs
LEFT JOIN video_counts USING (run_id, category)
LEFT JOIN channel_counts USING (run_id, category)
GROUP BY run_id, ROLLUP (category)
