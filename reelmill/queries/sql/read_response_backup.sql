WITH listed AS (
    SELECT *, list_transform(response.items, lambda i: CASE
        WHEN endpoint IS DISTINCT FROM 'search.list' THEN i.id
        WHEN json_valid(i.id) THEN json_extract_string(i.id, '$.videoId')
    END) AS ids
    FROM {{backup_calls}}
)
SELECT run_id, seq, is_sound, endpoint, category, search_text,
       response.nextPageToken AS next_page_token,
       CASE WHEN is_sound THEN coalesce(len(ids), 0)::INTEGER END AS item_count,
       CASE WHEN is_sound
            THEN coalesce(array_to_string([i FOR i IN ids IF i <> ''], ','), '') END AS item_ids
FROM listed
