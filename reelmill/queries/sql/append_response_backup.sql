SELECT run_id, seq, collected_at, endpoint, category,
       coalesce(len(response.items), 0) AS item_count,
       coalesce(list_sum([length(i.snippet.title) FOR i IN response.items]), 0)::BIGINT
           AS title_chars,
       coalesce(list_sum([len(i.snippet.tags) FOR i IN response.items]), 0)::BIGINT AS tag_total
FROM response_log
