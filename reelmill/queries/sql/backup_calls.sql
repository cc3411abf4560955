-- Each distinct backup line in the shape of the response log; a broken one holds only nulls.
WITH checked AS (
    SELECT DISTINCT run_id, seq, collected_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload END AS line
    FROM backup_lines
)
SELECT run_id, seq, collected_at, line IS NOT NULL AS is_sound,
       json_extract_string(line, '$.endpoint') AS endpoint,
       json_extract_string(line, '$.category') AS category,
       json_extract_string(line, '$.query') AS search_text,
       json_transform(json_extract(line, '$.response'), '{
           "nextPageToken": "VARCHAR",
           "items": [{
               "id": "VARCHAR",
               "snippet": {"title": "VARCHAR", "channelId": "VARCHAR", "publishedAt": "VARCHAR",
                           "tags": ["VARCHAR"], "country": "VARCHAR"},
               "statistics": {"viewCount": "VARCHAR", "likeCount": "VARCHAR",
                              "commentCount": "VARCHAR", "subscriberCount": "VARCHAR",
                              "videoCount": "VARCHAR"},
               "contentDetails": {"duration": "VARCHAR"}
           }]
       }') AS response
FROM checked
