-- The weekdays, numbered from Monday.
SELECT dayname(DATE '2024-01-01' + i::INTEGER) AS upload_day, (i + 1)::INTEGER AS day_no
FROM range(7) days(i)
