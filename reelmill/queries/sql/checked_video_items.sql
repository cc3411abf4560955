-- Every video item with its UTC publishing time, and the reason if it is invalid.
WITH parts AS (
    SELECT *, regexp_extract(
        item.snippet.publishedAt,
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?'
            || '(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
    ) AS t
    FROM {{log_items}}
    WHERE endpoint = 'videos.list'
), timed AS (
    SELECT * EXCLUDE (t),
           try_cast(t.day AS DATE)
               + to_hours(('0' || t.h)::INTEGER)
               + to_minutes(('0' || t.m)::INTEGER)
               + to_seconds(('0' || t.s)::INTEGER)
               + to_microseconds(rpad(t.fraction, 6, '0')::INTEGER)
               - to_minutes(if(t.sign = '-', -1, 1)
                   * (('0' || t.zone_h)::INTEGER * 60 + ('0' || t.zone_m)::INTEGER))
               AS published_at
    FROM parts
)
SELECT *, CASE
    WHEN coalesce(item.id, '') = '' THEN 'no_id'
    WHEN coalesce(item.snippet.title, '') = '' THEN 'no_title'
    WHEN coalesce(item.snippet.channelId, '') = '' THEN 'no_channel_id'
    WHEN coalesce(item.snippet.publishedAt, '') = '' THEN 'no_publish_time'
    WHEN published_at IS NULL THEN 'bad_publish_time'
END AS reason
FROM timed
