SELECT lower(piece) AS tag, count(*) AS tag_usage_count
FROM (SELECT unnest(string_split(trim(tags, ' '), ',')) AS piece FROM videos_cleaned)
WHERE trim(piece, ' ') <> ''
GROUP BY ALL
ORDER BY tag_usage_count DESC, tag
LIMIT 5
