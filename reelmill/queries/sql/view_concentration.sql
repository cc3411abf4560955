SELECT coalesce(max(top_share_pct), 0) AS top_share_pct FROM {{most_viewed_videos}}
