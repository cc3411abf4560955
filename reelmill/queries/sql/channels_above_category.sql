WITH means AS (
    SELECT category, channel_id, channel_name,
           sign(sum(view_count)) * ((20000 * abs(sum(view_count)) + count(*)) // (2 * count(*)))
               AS ten_thousandths
    FROM videos_cleaned
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT category, channel_id, channel_name, ten_thousandths / 10000 AS avg_channel_views,
       avg(ten_thousandths) OVER peers / 10000 AS avg_category_views
FROM means
WINDOW peers AS (PARTITION BY category)
QUALIFY ten_thousandths * count(*) OVER peers > sum(ten_thousandths) OVER peers
