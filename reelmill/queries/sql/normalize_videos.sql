WITH typed AS (
    SELECT *,
           list_transform(
               [item.statistics.viewCount, item.statistics.likeCount, item.statistics.commentCount],
               lambda c: coalesce(
                   try_cast(regexp_extract(c, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT), 0)
           ) AS counters,
           regexp_extract(coalesce(item.contentDetails.duration, ''),
                          '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$', ['h', 'm', 's']) AS span,
           list_filter(
               list_transform(item.snippet.tags,
                              lambda t: regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
               lambda t: t <> ''
           ) AS kept_tags
    FROM {{checked_video_items}}
    WHERE reason IS NULL
), rated AS (
    SELECT *, counters[1]::HUGEINT AS views, list_transform(
        [counters[2]::HUGEINT + counters[3], counters[2], counters[3]],
        lambda n: try_cast(
            if(views > 0, sign(n) * ((2000000 * abs(n) + views) // (2 * views)), 0)::DECIMAL(30, 0)
                * 0.0001 AS DECIMAL(10, 4))
    ) AS rates
    FROM typed
)
SELECT run_id, seq, item_pos,
       item.id AS video_id,
       item.snippet.title AS title,
       item.snippet.channelId AS channel_id,
       category,
       published_at,
       hour(published_at)::INTEGER AS upload_hour,
       dayname(published_at) AS upload_day,
       counters[1] AS view_count,
       counters[2] AS like_count,
       counters[3] AS comment_count,
       coalesce(try_cast(('0' || span.h)::DOUBLE * 3600 + ('0' || span.m)::DOUBLE * 60
                         + ('0' || span.s)::DOUBLE AS INTEGER), 0) AS duration_seconds,
       CASE WHEN len(item.snippet.tags) > 0
            THEN coalesce(array_to_string(kept_tags, ','), '') END AS tags,
       coalesce(len(kept_tags), 0)::INTEGER AS tag_count,
       length(item.snippet.title)::INTEGER AS title_length,
       len(regexp_extract_all(item.snippet.title, '[^\s\pZ]+'))::INTEGER AS title_word_count,
       rates[1] AS engagement_rate,
       rates[2] AS like_to_view_ratio,
       rates[3] AS comment_to_view_ratio,
       collected_at
FROM rated
