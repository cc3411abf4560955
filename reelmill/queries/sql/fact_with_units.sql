-- The fact table with engagement in whole ten-thousandths. Dividing a sum of these only once
-- gives equal doubles for equal means, so that ties are real ties.
SELECT *, (engagement_rate * 10000)::BIGINT AS units FROM videos_cleaned
