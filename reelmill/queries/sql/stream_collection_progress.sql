SELECT date_trunc('hour', collected_at) AS hour_start, category,
       count(*) FILTER (endpoint = 'search.list') AS search_calls,
       count(*) FILTER (endpoint = 'videos.list') AS video_calls,
       count(*) FILTER (endpoint = 'channels.list') AS channel_calls,
       coalesce(sum(len(response.items)) FILTER (endpoint = 'videos.list'), 0)::BIGINT
           AS video_items
FROM (SELECT DISTINCT ON (run_id, seq) * FROM response_log)
GROUP BY ALL
