SELECT * FROM {{category_top_videos}} v JOIN {{category_kpis}} k USING (category)
