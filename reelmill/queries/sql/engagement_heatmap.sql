SELECT upload_day, day_no,
       avg(engagement_rate) FILTER (hour = 0) AS h00,
       avg(engagement_rate) FILTER (hour = 1) AS h01,
       avg(engagement_rate) FILTER (hour = 2) AS h02,
       avg(engagement_rate) FILTER (hour = 3) AS h03,
       avg(engagement_rate) FILTER (hour = 4) AS h04,
       avg(engagement_rate) FILTER (hour = 5) AS h05,
       avg(engagement_rate) FILTER (hour = 6) AS h06,
       avg(engagement_rate) FILTER (hour = 7) AS h07,
       avg(engagement_rate) FILTER (hour = 8) AS h08,
       avg(engagement_rate) FILTER (hour = 9) AS h09,
       avg(engagement_rate) FILTER (hour = 10) AS h10,
       avg(engagement_rate) FILTER (hour = 11) AS h11,
       avg(engagement_rate) FILTER (hour = 12) AS h12,
       avg(engagement_rate) FILTER (hour = 13) AS h13,
       avg(engagement_rate) FILTER (hour = 14) AS h14,
       avg(engagement_rate) FILTER (hour = 15) AS h15,
       avg(engagement_rate) FILTER (hour = 16) AS h16,
       avg(engagement_rate) FILTER (hour = 17) AS h17,
       avg(engagement_rate) FILTER (hour = 18) AS h18,
       avg(engagement_rate) FILTER (hour = 19) AS h19,
       avg(engagement_rate) FILTER (hour = 20) AS h20,
       avg(engagement_rate) FILTER (hour = 21) AS h21,
       avg(engagement_rate) FILTER (hour = 22) AS h22,
       avg(engagement_rate) FILTER (hour = 23) AS h23
FROM {{weekday_numbers}} days
LEFT JOIN (SELECT *, coalesce(upload_hour, 0) AS hour FROM videos_cleaned) fact USING (upload_day)
GROUP BY ALL
