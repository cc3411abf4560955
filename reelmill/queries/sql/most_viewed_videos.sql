WITH ranked AS (
    SELECT row_number() OVER (ORDER BY view_count DESC, video_id)::INTEGER AS views_rank,
           video_id, title, view_count, sum(view_count) OVER () AS everything
    FROM videos_cleaned
)
SELECT views_rank, video_id, title, view_count,
       if(everything > 0, 100 * sum(view_count) OVER () / everything, 0) AS top_share_pct
FROM ranked
WHERE views_rank <= 10
