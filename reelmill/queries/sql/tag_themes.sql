WITH RECURSIVE uses AS (
    SELECT video_id, tag, count(*) OVER (PARTITION BY tag) AS video_count
    FROM {{video_tags}}
    QUALIFY video_count >= 5
), links AS (
    SELECT x.tag AS a, y.tag AS b
    FROM uses x JOIN uses y USING (video_id)
    GROUP BY x.tag, y.tag, x.video_count, y.video_count
    HAVING 5 * count(*) >= x.video_count + y.video_count - count(*)
), reached(tag, video_count, other) AS (
    SELECT tag, video_count, tag FROM uses
    UNION
    SELECT tag, video_count, b FROM reached JOIN links ON a = other
)
SELECT tag, video_count, min(other) AS theme, count(*) AS theme_size FROM reached GROUP BY ALL
