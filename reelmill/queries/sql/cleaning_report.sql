SELECT (SELECT count(*) FROM videos JOIN channels USING (channel_id)) AS rows_before,
       count(*) AS rows_after_filters,
       count(*) FILTER (tags IS NULL) AS nulls_fixed_tags,
       count(*) FILTER (tag_count IS NULL) AS nulls_fixed_tag_count,
       max(cap)::DOUBLE AS engagement_p99,
       count(*) FILTER (engagement_rate > cap) AS outliers_capped,
       count(*) AS rows_after
FROM (SELECT *, {{engagement_cap}} AS cap FROM {{passing_videos}})
