WITH pages AS (
    SELECT run_id, category, count(*) AS page_count,
           sum(coalesce(len(response.items), 0))::BIGINT AS result_count,
           last(coalesce(response.nextPageToken, '') <> '' ORDER BY seq) AS has_more_pages
    FROM (SELECT DISTINCT ON (run_id, seq) * FROM response_log)
    WHERE endpoint = 'search.list'
    GROUP BY run_id, category
), found AS (
    SELECT run_id, category, count(*) AS videos FROM {{first_seen_videos}} GROUP BY ALL
)
SELECT pages.*, coalesce(videos, 0) AS new_videos
FROM pages LEFT JOIN found USING (run_id, category)
