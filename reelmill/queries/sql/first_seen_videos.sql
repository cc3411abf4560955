SELECT run_id, video_id, seq, item_pos, category,
       count(*) OVER video AS hit_count,
       count(DISTINCT category) OVER video AS category_count
FROM {{search_hits}}
WINDOW video AS (PARTITION BY run_id, video_id)
QUALIFY row_number() OVER (video ORDER BY seq, item_pos) = 1
