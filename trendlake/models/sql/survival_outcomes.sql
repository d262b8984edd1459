-- The rows whose survival is predicted, with what then happened.
-- uses: curated_statistics
SELECT d.video_id, d.region, d.trending_date_parsed, bool_or(n.video_id = d.video_id) AS stays
FROM curated_statistics d
JOIN curated_statistics n ON n.region = d.region AND n.trending_date_parsed = d.trending_date_parsed + 1
WHERE d.trending_date_parsed >= DATE '2024-01-29'
GROUP BY ALL
