SELECT count(*) AS video_count, count(DISTINCT category) AS category_count,
       coalesce(string_agg(DISTINCT category, '|' ORDER BY category), '') AS category_list,
       max(collected_at) AS last_updated, max(view_count) AS max_views
FROM videos_cleaned
