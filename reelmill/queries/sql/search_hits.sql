WITH found AS (
    SELECT *, CASE WHEN json_valid(item.id) THEN item.id END AS id_object
    FROM {{log_items}}
    WHERE endpoint = 'search.list'
)
SELECT run_id, seq, item_pos, json_extract_string(id_object, '$.videoId') AS video_id,
       category, search_text
FROM found
WHERE json_type(id_object, '$.videoId') = 'VARCHAR' AND video_id <> ''
