-- One row per item of each distinct API call.
SELECT run_id, seq, collected_at, endpoint, category, search_text,
       (generate_subscripts(response.items, 1) - 1)::INTEGER AS item_pos,
       unnest(response.items) AS item
FROM (SELECT DISTINCT ON (run_id, seq) * FROM response_log)
