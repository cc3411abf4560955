WITH fetched AS (
    SELECT *, list_transform(
        [item.statistics.subscriberCount, item.statistics.videoCount, item.statistics.viewCount],
        lambda c: regexp_extract(c, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1)
    ) AS digits
    FROM {{log_items}}
    WHERE endpoint = 'channels.list' AND item.id <> ''
)
SELECT run_id, seq, item_pos,
       item.id AS channel_id,
       regexp_replace(coalesce(item.snippet.title, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           AS channel_name,
       coalesce(try_cast(digits[1] AS BIGINT), 0) AS subscriber_count,
       coalesce(try_cast(digits[2] AS INTEGER), 0) AS total_video_count,
       coalesce(try_cast(digits[3] AS BIGINT), 0) AS total_channel_views,
       item.snippet.country AS country,
       collected_at
FROM fetched
