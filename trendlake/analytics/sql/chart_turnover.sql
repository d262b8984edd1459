-- uses: chart_entries
WITH today AS (
    SELECT video_id, region, trending_date_parsed, debut
    FROM curated_statistics
    JOIN chart_entries USING (video_id, region)
),
yesterday AS (
    SELECT video_id, region, trending_date_parsed + 1 AS trending_date_parsed, true AS was_there
    FROM curated_statistics
)
SELECT region, trending_date_parsed, count(debut) AS videos,
       count(*) FILTER (debut = trending_date_parsed) AS debuts, count(debut) FILTER (was_there) AS stayed,
       count(*) FILTER (debut < trending_date_parsed AND was_there IS NULL) AS returned,
       count(*) FILTER (debut IS NULL) AS dropped
FROM today
FULL JOIN yesterday USING (video_id, region, trending_date_parsed)
GROUP BY region, trending_date_parsed
HAVING videos > 0
